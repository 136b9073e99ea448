"""Render a logistic regression model row as a PMML 4.2 document, column-wise.

The document is built from Spark string expressions, so every advertiser's
document is produced on the executors that hold its row. Numbers are written
with Java's shortest round-trip spelling, so reading the document back gives
the exact coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PMML_NAMESPACE = "http://www.dmg.org/PMML-4_2"


def xml_escape(text: Column) -> Column:
    """Escape the five XML special characters for use inside an attribute value."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _number(x: Column) -> Column:
    # XML Schema spells infinity INF.
    return F.replace(x.cast("double").cast("string"), F.lit("Infinity"), F.lit("INF"))


def logistic_pmml(
    feature_names: Column,
    coefficients: Column,
    intercept: Column,
    model_name: Column,
    target: str = "label",
) -> Column:
    """PMML text of ``P(target = 1) = 1 / (1 + exp(-(intercept + w . x)))``."""
    names = F.transform(feature_names, xml_escape)
    target_esc = xml_escape(F.lit(target))
    data_fields = F.array_join(
        F.transform(
            names,
            lambda n: F.concat(F.lit('    <DataField name="'), n,
                               F.lit('" optype="continuous" dataType="double"/>\n')),
        ),
        "",
    )
    mining_fields = F.array_join(
        F.transform(names, lambda n: F.concat(F.lit('      <MiningField name="'), n, F.lit('"/>\n'))),
        "",
    )
    predictors = F.array_join(
        F.transform(
            F.arrays_zip(names.alias("n"), coefficients.alias("c")),
            lambda p: F.concat(
                F.lit('      <NumericPredictor name="'), p["n"],
                F.lit('" exponent="1" coefficient="'), _number(p["c"]), F.lit('"/>\n'),
            ),
        ),
        "",
    )
    return F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n'),
        F.lit(f'<PMML xmlns="{PMML_NAMESPACE}" version="4.2">\n'),
        F.lit('  <Header description="logistic regression"/>\n'),
        F.lit('  <DataDictionary numberOfFields="'), (F.size(names) + 1).cast("string"), F.lit('">\n'),
        data_fields,
        F.lit('    <DataField name="'), target_esc,
        F.lit('" optype="categorical" dataType="string">\n'
              '      <Value value="0"/>\n      <Value value="1"/>\n    </DataField>\n'),
        F.lit("  </DataDictionary>\n"),
        F.lit('  <RegressionModel modelName="'), xml_escape(model_name),
        F.lit('" functionName="classification" normalizationMethod="logit">\n'),
        F.lit("    <MiningSchema>\n"),
        mining_fields,
        F.lit('      <MiningField name="'), target_esc, F.lit('" usageType="target"/>\n'),
        F.lit("    </MiningSchema>\n"),
        F.lit('    <RegressionTable intercept="'), _number(intercept), F.lit('" targetCategory="1">\n'),
        predictors,
        F.lit("    </RegressionTable>\n"),
        F.lit('    <RegressionTable intercept="0.0" targetCategory="0"/>\n'),
        F.lit("  </RegressionModel>\n</PMML>\n"),
    )
