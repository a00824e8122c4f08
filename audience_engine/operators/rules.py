"""Seed-audience rules: nested AND/OR trees of column comparisons, compiled to Columns.

A rule is JSON: ``{"logic": "AND"|"OR", "conditions": [...]}`` where each
condition is a leaf ``{"column", "op", "value"}`` or a nested group.  Rules
are parsed and validated on the driver (they are configuration, not data)
and become one boolean Column each; values enter as literals, never as SQL
text.  Nulls follow SQL three-valued logic: a row matches only when the whole
rule is true.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.columns import col, is_numeric

# The comparison operators a leaf may use (matched ignoring case).
OPERATORS = ("=", "!=", ">", "<", ">=", "<=", "IN", "NOT IN", "LIKE", "IS NULL", "IS NOT NULL")
IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,63}$")


class RuleError(ValueError):
    """A seed rule that cannot be compiled."""

    def __init__(self, config_id, message: str):
        super().__init__(f"config {config_id}: {message}")
        self.config_id = config_id


@dataclass
class CompiledRule:
    condition: Column
    columns: list[str] = field(default_factory=list)


def _resolve(name: object, schema: T.StructType, config_id) -> T.StructField:
    if not isinstance(name, str) or not IDENTIFIER.match(name):
        raise RuleError(config_id, f"invalid column name {name!r}")
    for f in schema.fields:
        if f.name.lower() == name.lower():
            return f
    raise RuleError(config_id, f"unknown column {name!r}")


def _literal_compare(c: Column, field_: T.StructField, op: str, value) -> Column:
    if isinstance(value, (list, dict)):
        raise ValueError("a list value needs IN or NOT IN")
    if isinstance(value, bool) or value is None:
        v = F.lit(value)
    elif isinstance(value, (int, float)) and is_numeric(field_.dataType):
        v = F.lit(value)
    elif isinstance(value, (int, float)):
        # A number against a text column compares the text of the number.
        c, v = c.cast("string"), F.lit(str(value))
    else:
        if is_numeric(field_.dataType):
            c = c.cast("string")
        v = F.lit(str(value))
    return {"=": c == v, "!=": c != v, ">": c > v, "<": c < v, ">=": c >= v, "<=": c <= v}[op]


def _list_values(c: Column, field_: T.StructField, values) -> tuple[Column, list]:
    if not isinstance(values, list) or not values:
        raise ValueError("IN needs a non-empty list")
    # A null in the list stays null: it matches nothing, and leaves NOT IN undecided.
    known = [v for v in values if v is not None]
    nulls = [None] * (len(known) < len(values))
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in known) \
            and is_numeric(field_.dataType):
        return c, [*known, *nulls]
    return c.cast("string"), [*map(str, known), *nulls]


def compile_node(node: object, schema: T.StructType, config_id, columns: list[str]) -> Column:
    if not isinstance(node, Mapping):
        raise RuleError(config_id, "a rule node must be an object")
    if "conditions" in node:
        children = node.get("conditions")
        if not isinstance(children, list) or not children:
            raise RuleError(config_id, "empty group")
        logic = str(node.get("logic") or "AND").upper()
        if logic not in ("AND", "OR"):
            raise RuleError(config_id, f"unknown logic {node.get('logic')!r}")
        parts = [compile_node(ch, schema, config_id, columns) for ch in children]
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if logic == "AND" else (out | p)
        return out
    field_ = _resolve(node.get("column"), schema, config_id)
    if field_.name not in columns:
        columns.append(field_.name)
    op = str(node.get("op") or "").strip().upper()
    op = re.sub(r"\s+", " ", op)
    if op not in OPERATORS:
        raise RuleError(config_id, f"unknown operator {node.get('op')!r}")
    c = col(field_.name)
    try:
        if op == "IS NULL":
            return c.isNull()
        if op == "IS NOT NULL":
            return c.isNotNull()
        if op in ("IN", "NOT IN"):
            cc, values = _list_values(c, field_, node.get("value"))
            inside = cc.isin(values)
            return inside if op == "IN" else ~inside
        if op == "LIKE":
            if not isinstance(node.get("value"), str):
                raise ValueError("LIKE needs a text pattern")
            return c.cast("string").like(node["value"])
        if "value" not in node:
            raise ValueError(f"{op} needs a value")
        return _literal_compare(c, field_, op, node.get("value"))
    except ValueError as exc:
        raise RuleError(config_id, str(exc)) from exc


def compile_rule(rule: str | Mapping, schema: T.StructType, config_id=None) -> CompiledRule:
    """Parse and validate one rule against a table schema; raise RuleError when invalid."""
    if isinstance(rule, str):
        try:
            rule = json.loads(rule)
        except json.JSONDecodeError as exc:
            raise RuleError(config_id, f"rule is not JSON: {exc}") from exc
    columns: list[str] = []
    cond = compile_node(rule, schema, config_id, columns)
    return CompiledRule(cond, columns)


@dataclass
class SeedConfig:
    config_id: int
    name: str
    pos: CompiledRule
    neg: CompiledRule
    neg_ratio: object
    max_seeds: int | None
    is_active: bool

    @property
    def rule_columns(self) -> list[str]:
        seen = []
        for c in self.pos.columns + self.neg.columns:
            if c not in seen:
                seen.append(c)
        return seen


def load_configs(configs: DataFrame, schema: T.StructType, active_only: bool = False
                 ) -> tuple[list[SeedConfig], dict[int, str]]:
    """Compile every config's two rules; return the valid configs and the errors by config.

    Seed configs are a short list of audience definitions, so they are read
    to the driver once.
    """
    rows = configs.select("config_id", "config_name", "pos_rules", "neg_rules", "neg_ratio",
                          "max_seeds", "is_active").collect()
    valid, errors = [], {}
    for r in sorted(rows, key=lambda x: x["config_id"]):
        if active_only and not r["is_active"]:
            continue
        try:
            pos = compile_rule(r["pos_rules"], schema, r["config_id"])
            neg = compile_rule(r["neg_rules"], schema, r["config_id"])
        except RuleError as exc:
            errors[r["config_id"]] = str(exc)
            continue
        valid.append(SeedConfig(r["config_id"], r["config_name"], pos, neg, r["neg_ratio"],
                                r["max_seeds"], bool(r["is_active"])))
    return valid, errors


def rule_flags(customers: DataFrame, configs: Iterable[SeedConfig], id_col: str,
               extra: Iterable[str] = ()) -> DataFrame:
    """One row per (config, customer): pos and neg as three-valued booleans.

    The configs are few, so this is a narrow generate over one scan of the
    customers, with no shuffle.
    """
    configs = list(configs)
    if not configs:
        schema = (f"config_id bigint, {id_col} string, pos boolean, neg boolean")
        return customers.sparkSession.createDataFrame([], schema)
    structs = [F.struct(F.lit(c.config_id).cast("long").alias("config_id"),
                        c.pos.condition.alias("pos"), c.neg.condition.alias("neg"))
               for c in configs]
    return customers.select(col(id_col), *[col(e) for e in extra], F.inline(F.array(*structs)))


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))
