"""Model configurations: validation, grid expansion and resolution to fit settings.

A config names the feature columns (in coefficient order), the label column,
and a search grid of ``maxIterations x regParameters x elasticNetParameters``
with a fold count. Configs are a handful of rows, so resolving one to plain
Python values on the driver is cheap and bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrainingConfig:
    """Settings of one training run, resolved from a config row."""

    config_id: int
    product: str | None
    version: str | None
    name: str | None
    features: tuple[str, ...]
    label: str
    max_iterations: tuple[int, ...]
    reg_params: tuple[float, ...]
    elastic_net_params: tuple[float, ...]
    fit_intercept: bool = True
    folds: int = 3
    problems: tuple[str, ...] = field(default=())

    @property
    def identity(self) -> dict[str, str | None]:
        return {"product": self.product, "version": self.version, "name": self.name}

    def grid(self) -> list[tuple[int, float, float]]:
        """Combinations in search order; the first of equally good ones wins."""
        seen, out = set(), []
        for m in self.max_iterations:
            for r in self.reg_params:
                for a in self.elastic_net_params:
                    if (m, r, a) not in seen:
                        seen.add((m, r, a))
                        out.append((m, r, a))
        return out


class InvalidConfigError(ValueError):
    pass


def _problem_columns(training_columns: Sequence[str]) -> DataFrame:
    cols = F.array(*[F.lit(c) for c in training_columns])
    conf = F.col("configuration")
    missing_features = F.transform(
        F.filter(F.col("features"), lambda f: ~F.array_contains(cols, f)),
        lambda f: F.concat(F.lit("missing_feature:"), f),
    )

    def empty(name: str):
        arr = conf[name]
        return F.when(arr.isNull() | (F.size(arr) == 0), F.lit(f"empty_grid:{name}"))

    flags = F.array(
        F.when(~F.array_contains(cols, F.col("label")), F.lit("missing_label")),
        empty("maxIterations"),
        empty("regParameters"),
        empty("elasticNetParameters"),
        F.when(conf["numsFolds"].isNull() | (conf["numsFolds"] < 2), F.lit("bad_folds")),
        F.when(
            F.coalesce(F.exists(conf["regParameters"], lambda x: x < 0), F.lit(False)),
            F.lit("bad_value:regParameters"),
        ),
        F.when(
            F.coalesce(
                F.exists(conf["elasticNetParameters"], lambda x: (x < 0) | (x > 1)), F.lit(False)
            ),
            F.lit("bad_value:elasticNetParameters"),
        ),
    )
    return F.array_sort(F.concat(F.coalesce(missing_features, F.array().cast("array<string>")),
                                 F.array_compact(flags)))


def validate_model_configs(configs: DataFrame, training_columns: Sequence[str]) -> DataFrame:
    """Every config with its sorted list of problems and a validity flag."""
    problems = _problem_columns(training_columns)
    return configs.select(
        "config_id", problems.alias("problems")
    ).withColumn("valid", F.size("problems") == 0)


def expand_parameter_grid(configs: DataFrame) -> DataFrame:
    """One row per distinct (maxIterations, regParameter, elasticNetParameter) of each config."""
    conf = F.col("configuration")
    return (
        configs.select(
            "config_id",
            F.explode(F.array_distinct(conf["maxIterations"])).alias("max_iter"),
            conf["regParameters"].alias("_r"),
            conf["elasticNetParameters"].alias("_a"),
        )
        .select("config_id", "max_iter", F.explode(F.array_distinct("_r")).alias("reg_param"), "_a")
        .select(
            "config_id", "max_iter", "reg_param",
            F.explode(F.array_distinct("_a")).alias("elastic_net_param"),
        )
    )


def resolve_config(
    configs: DataFrame, config_id: int, training_columns: Sequence[str], strict: bool = True
) -> TrainingConfig:
    """Read one config row into a :class:`TrainingConfig`.

    With ``strict`` a config with problems raises :class:`InvalidConfigError`
    listing them, before any training job starts.
    """
    checked = validate_model_configs(configs.where(F.col("config_id") == config_id), training_columns)
    rows = configs.where(F.col("config_id") == config_id).join(checked, "config_id").collect()
    if not rows:
        raise InvalidConfigError(f"no model config with config_id {config_id}")
    r = rows[0]
    conf = r["configuration"]
    problems = tuple(r["problems"])
    if strict and problems:
        raise InvalidConfigError(f"model config {config_id} is invalid: {', '.join(problems)}")
    fit_intercept = True if conf["fitIntercept"] is None else bool(conf["fitIntercept"])
    return TrainingConfig(
        config_id=int(r["config_id"]),
        product=r["product"],
        version=r["version"],
        name=r["name"],
        features=tuple(r["features"] or ()),
        label=r["label"],
        max_iterations=tuple(int(x) for x in (conf["maxIterations"] or ()) if x is not None),
        reg_params=tuple(float(x) for x in (conf["regParameters"] or ()) if x is not None),
        elastic_net_params=tuple(
            float(x) for x in (conf["elasticNetParameters"] or ()) if x is not None
        ),
        fit_intercept=fit_intercept,
        folds=int(conf["numsFolds"]) if conf["numsFolds"] is not None else 0,
        problems=problems,
    )
