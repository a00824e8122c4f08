"""Cleaning, feature selection and encoding as ``pyspark.ml`` stages.

``FeaturePreparation`` learns all three from the rows it is fitted on. As the first stage
of a pipeline under cross-validation it is therefore fitted again for every fold, and no
fold's held-out rows influence the features they are judged by. Both stages can be saved.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from audience_engine import settings as S
from audience_engine.operators import woe
from audience_engine.operators.clean import CleaningModel, fit_cleaning
from audience_engine.operators.frame import Roles
from audience_engine.operators.model import AudienceModel, Encoding, check_features, collect_levels
from audience_engine.operators.quantiles import quantile_arrays


@dataclass
class Preparation:
    cleaning: CleaningModel
    encoding: Encoding
    kept: list[str]
    screened: list[tuple]    # feature, type, IV, kept, reason


def prepare(train: DataFrame, roles: Roles, var_rm: Sequence[str] = (), var_kp: Sequence[str] = (),
            extra_denylist: Sequence[str] = (), allow: Sequence[str] = ()) -> Preparation:
    """Learn cleaning statistics, kept features and their levels from labelled rows."""
    # Caps, medians and the edges of bins are quantiles of the same values, found together.
    found = quantile_arrays(woe.numeric_triples(train, roles.numeric), [S.CAP_QUANTILE, 0.5, *woe.quantile_levels()]).collect() \
        if roles.numeric else []
    quantiles = {r["feature"]: r["quantiles"][:2] for r in found}
    edges = {r["feature"]: sorted(set(r["quantiles"][2:])) for r in found}

    def screen() -> list[tuple]:
        selected = woe.select_features(woe.missing_screen(train, roles.features), woe.identical_screen(train, roles.features),
                                       woe.iv_table(train, roles, edges=edges), var_rm=var_rm, var_kp=var_kp)
        return [tuple(r) for r in selected.select("feature", "feature_type", "iv", "kept", "reason").collect()]

    # Neither needs the other, so their many short jobs run side by side.
    with ThreadPoolExecutor(max_workers=1) as beside:
        screening = beside.submit(screen)
        cleaning = fit_cleaning(train, roles.numeric, roles.categorical, quantiles=quantiles)
        screened = screening.result()
    names = {r[0] for r in screened if r[3]}
    kept = [f for f in roles.features if f in names]
    check_features(kept, extra_denylist, allow=allow)
    categorical = [f for f in roles.categorical if f in names]
    levels = collect_levels(cleaning.transform(train, keep=(S.LABEL_COL,)), categorical)
    return Preparation(cleaning, Encoding([f for f in roles.numeric if f in names], categorical, levels), kept, screened)


class FeaturePreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns how to turn model-frame rows into the vector ``features``."""

    numeric = Param(Params._dummy(), "numeric", "numeric features", TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "categorical features", TypeConverters.toListString)
    removed = Param(Params._dummy(), "removed", "features never kept", TypeConverters.toListString)
    forced = Param(Params._dummy(), "forced", "features always kept", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, numeric=None, categorical=None, removed=None, forced=None):
        super().__init__()
        self._setDefault(numeric=[], categorical=[], removed=[], forced=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PreparedFeatures":
        roles = Roles(tuple(self.getOrDefault("numeric")), tuple(self.getOrDefault("categorical")))
        found = prepare(dataset, roles, self.getOrDefault("removed"), self.getOrDefault("forced"))
        state = {"cleaning": found.cleaning.to_json(), "kept": found.kept, "numeric": found.encoding.numeric,
                 "categorical": found.encoding.categorical, "levels": found.encoding.levels, "inputs": roles.features}
        return PreparedFeatures(state=json.dumps(state))


class PreparedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies what was learned; all columns that aren't features pass through."""

    state = Param(Params._dummy(), "state", "what was learned, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = json.loads(self.getOrDefault("state"))
        model = AudienceModel(CleaningModel.from_json(state["cleaning"]),
                              Encoding(state["numeric"], state["categorical"], state["levels"]), state["kept"], None, 0)
        return model.features_frame(dataset, [c for c in dataset.columns if c not in set(state["inputs"])])


class SharedPreparation(Pipeline):
    """A pipeline that prepares rows once for all settings of its last stage."""

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, PipelineModel]]:
        *first, last = self.getStages()
        if any(param.parent != last.uid for settings in paramMaps for param in settings):
            return super().fitMultiple(dataset, paramMaps)
        prepared = Pipeline(stages=first).fit(dataset)
        return map(lambda fitted: (fitted[0], PipelineModel([*prepared.stages, fitted[1]])),
                   last.fitMultiple(prepared.transform(dataset), paramMaps))
