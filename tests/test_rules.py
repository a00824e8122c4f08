import json

import pytest

from audience_engine.operators import rules as rl

# Invented customers; the last has no known age or region.
ROWS = [("K1", 34, "North", 12.5), ("K2", 61, "South", 0.0), ("K3", 34, "West", None), ("K4", None, None, 3.0)]


@pytest.fixture
def people(spark):
    return spark.createDataFrame(ROWS, "ClientID string, Age long, Region string, NetWorth double")


def matching(df, *conditions, logic="AND"):
    rule = rl.compile_rule(json.dumps({"logic": logic, "conditions": conditions}), df.schema)
    return {r.ClientID for r in df.filter(rule.condition).collect()}


def leaf(column, op, *value):
    return {"column": column, "op": op} | ({"value": value[0]} if value else {})


def test_unknown_values_match_neither_a_comparison_nor_its_negation(people):
    rule = rl.compile_rule({"conditions": [leaf("Age", ">", 50)]}, people.schema)
    assert {r.ClientID for r in people.filter(rule.condition).collect()} == {"K2"}
    assert {r.ClientID for r in people.filter(~rule.condition).collect()} == {"K1", "K3"}


def test_null_in_a_list_follows_three_valued_logic(people):
    assert matching(people, leaf("Age", "IN", [34, None])) == {"K1", "K3"}
    assert matching(people, leaf("Age", "NOT IN", [34, None])) == set()
    assert matching(people, leaf("Region", "IN", ["South", None])) == {"K2"}
    assert matching(people, leaf("Region", "NOT IN", ["South", None])) == set()
    assert matching(people, leaf("Region", "NOT IN", ["South"])) == {"K1", "K3"}


def test_groups_nest_and_name_their_columns(people):
    inner = {"logic": "and", "conditions": [leaf("Age", "=", 34), leaf("region", "in", ["West"])]}
    assert matching(people, leaf("NetWorth", ">=", 10), inner, logic="OR") == {"K1", "K3"}
    rule = rl.compile_rule({"logic": "OR", "conditions": [leaf("NetWorth", ">=", 10), inner]}, people.schema)
    assert rule.columns == ["NetWorth", "Age", "Region"]


def test_like_heeds_case_and_null_tests_need_no_value(people):
    assert matching(people, leaf("Region", "like", "%th")) == {"K1", "K2"}
    assert matching(people, leaf("Region", "like", "n%")) == set()
    assert matching(people, leaf("Region", "is null")) == {"K4"}


@pytest.mark.parametrize("conditions", [
    [],
    [leaf("Age) OR (1=1", "=", 1)],
    [leaf("Height", "=", 1)],
    [leaf("Age", "BETWEEN", 1)],
    [leaf("Age", "IN", [])],
    [leaf("Age", "<")],
])
def test_invalid_rules_name_their_config(people, conditions):
    with pytest.raises(rl.RuleError, match="config 31"):
        rl.compile_rule({"conditions": conditions}, people.schema, config_id=31)
