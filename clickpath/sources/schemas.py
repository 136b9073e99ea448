"""Declared schemas of the input tables.

Reading with a declared schema skips inference, fails fast on drift, and lets
Catalyst prune columns before anything is decoded.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B, I = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AD_CLICKS = _schema(
    ("click_id", L), ("ts_ms", L), ("ad_id", L), ("advertiser_acct_id", L), ("ip", S),
    ("user_agent", S), ("placement", S), ("bid", S), ("landing_url", S), ("received_at", TS),
)

AD_CONVERSIONS = _schema(
    ("conversion_id", L), ("ts_ms", L), ("ip", S), ("ad_id", L), ("user_agent", S),
    ("app_id", S), ("received_at", TS),
)

AD_LOG_LINES = _schema(
    ("line_id", L), ("logged_at", TS), ("source_host", S), ("raw", S), ("client_ip", S),
)

FEATURE_COLUMNS = (
    "f_hour", "f_bid", "f_android", "f_sessions_7d", "f_prior_installs", "f_ctr_30d",
)

INSTALL_TRAINING = _schema(
    ("row_id", L), ("advertiser_acct_id", L), *[(f, D) for f in FEATURE_COLUMNS], ("label", D),
)

HOLDOUT_SCORES = _schema(
    ("score_id", L), ("advertiser_acct_id", L), ("probability", D), ("label", D),
    ("prediction", D),
)

LR_MODELS = _schema(
    ("model_id", L), ("advertiser_acct_id", L), ("config_name", S), ("trained_at", TS),
    ("feature_names", T.ArrayType(S)), ("intercept", D), ("coefficients", T.ArrayType(D)),
    ("status", S),
)

AD_CATALOG = _schema(("ad_id", L), ("advertiser_acct_id", L), ("app_id", S))

MODEL_CONFIGURATION = _schema(
    ("maxIterations", T.ArrayType(I)), ("regParameters", T.ArrayType(D)),
    ("elasticNetParameters", T.ArrayType(D)), ("fitIntercept", B), ("numsFolds", I),
)

MODEL_CONFIGS = _schema(
    ("config_id", L), ("product", S), ("version", S), ("name", S),
    ("features", T.ArrayType(S)), ("label", S), ("configuration", MODEL_CONFIGURATION),
)

TABLES = {
    "ad_clicks": AD_CLICKS,
    "ad_conversions": AD_CONVERSIONS,
    "ad_log_lines": AD_LOG_LINES,
    "install_training": INSTALL_TRAINING,
    "holdout_scores": HOLDOUT_SCORES,
    "lr_models": LR_MODELS,
    "model_configs": MODEL_CONFIGS,
    "ad_catalog": AD_CATALOG,
}
