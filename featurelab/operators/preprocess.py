"""Encoding dictionaries, imputation, scaling and the fitted preprocessing pipeline.

Everything learned from data (medians, means, vocabularies) lives in ``Estimator``/``Model``
pairs so a pipeline fitted on training rows is applied unchanged to other rows.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window, functions as F

from featurelab.operators.ordered import approx_medians, exact_medians
from featurelab.operators.statistics import by_column


# ---------------------------------------------------------------- dictionaries as tables

def label_encoding(df: DataFrame, cols: list[str], null_text: str = "NaN") -> DataFrame:
    """``(col_name, value, code)``: null spelled ``null_text``, codes 0..k-1 in code-point order."""
    arr = F.array(*[F.struct(F.lit(c).alias("col_name"), F.coalesce(F.col(c).cast("string"), F.lit(null_text))
                             .alias("value")) for c in cols])
    vals = df.select(F.explode(arr).alias("cv")).select("cv.*").distinct()
    w = Window.partitionBy("col_name").orderBy("value")
    return vals.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def frequency_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(col_name, value, cnt, code)``: non-null values coded by descending count, ties by value."""
    arr = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (df.select(F.explode(arr).alias("cv")).select("cv.*").where(F.col("value").isNotNull())
              .groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("col_name").orderBy(F.col("cnt").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def one_hot_column(df: DataFrame, col: str, out: str = "onehot") -> DataFrame:
    """Append an array of indicators, one per known value of ``col`` in frequency order.

    The vocabulary is joined as a table of one row per category; null or unknown values give all zeros.
    """
    vocab = frequency_index(df, [col]).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
    k = vocab.count()
    j = df.join(vocab, df[col] == vocab["_v"], "left")
    ind = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: F.when(i == F.col("_code"), F.lit(1.0)).otherwise(F.lit(0.0)))
    ind = ind if k > 0 else F.array().cast("array<double>")
    return j.withColumn(out, ind).drop("_v", "_code")


# ---------------------------------------------------------------- fitted stages

class _ColumnStage(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns", TypeConverters.toListString)

    def _io(self):
        ins = self.getOrDefault(self.inputCols)
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else ins
        return ins, outs


class FillValuesModel(Model, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Replace nulls of each input column by its learned value."""

    values = Param(Params._dummy(), "values", "fill value per column", TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=outputCols or inputCols, values=values)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self._io()
        vals = self.getOrDefault(self.values)
        return df.withColumns({o: F.coalesce(F.col(i).cast("double"), F.lit(float(v)))
                               for i, o, v in zip(ins, outs, vals)})


class MedianImputer(Estimator, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each column's median of non-null values (exact by default; ``approximate`` uses a
    one-pass sketch). A column without values is filled with 0."""

    approximate = Param(Params._dummy(), "approximate", "use a one-pass sketch", TypeConverters.toBoolean)

    def __init__(self, inputCols=None, outputCols=None, approximate=False):
        super().__init__()
        self._set(approximate=approximate)
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=outputCols or inputCols)

    def _fit(self, df: DataFrame) -> FillValuesModel:
        ins, outs = self._io()
        meds = (approx_medians if self.getOrDefault(self.approximate) else exact_medians)(df, ins)
        return FillValuesModel(ins, outs, [meds[c] if meds[c] is not None else 0.0 for c in ins])


class StandardizeModel(Model, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "column deviations", TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=outputCols or inputCols, means=means, stds=stds)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, outs = self._io()
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        cols = {}
        for i, o, mu, sd in zip(ins, outs, m, s):
            x = F.col(i).cast("double")
            cols[o] = (x - F.lit(mu)) / F.lit(sd) if sd and sd > 0 else F.when(x.isNotNull(), F.lit(0.0))
        return df.withColumns(cols)


class Standardizer(Estimator, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale by the mean and the population (ddof 0) or sample (ddof 1) deviation;
    a constant column becomes 0."""

    ddof = Param(Params._dummy(), "ddof", "0 population, 1 sample", TypeConverters.toInt)

    def __init__(self, inputCols=None, outputCols=None, ddof=0):
        super().__init__()
        self._set(ddof=ddof)
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=outputCols or inputCols)

    def _fit(self, df: DataFrame) -> StandardizeModel:
        ins, outs = self._io()
        sd = F.stddev_pop if self.getOrDefault(self.ddof) == 0 else F.stddev_samp
        found = {r["col_name"]: r for r in by_column(df, ins, [F.avg("v").alias("mean"), sd("v").alias("std")]).collect()}
        return StandardizeModel(ins, outs, [found[c]["mean"] or 0.0 for c in ins], [found[c]["std"] or 0.0 for c in ins])


class FillText(Transformer, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Null categories become a constant text."""

    value = Param(Params._dummy(), "value", "replacement text", TypeConverters.toString)

    def __init__(self, inputCols=None, value="Missing"):
        super().__init__()
        self._set(value=value)
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        ins, _ = self._io()
        return df.fillna(self.getOrDefault(self.value), subset=ins)


class DropColumns(Model, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Drop the listed columns; unknown names are ignored and an empty list changes nothing."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._set(inputCols=list(inputCols or []), outputCols=[])

    def dropped(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped())


class CountWords(Transformer, _ColumnStage, DefaultParamsReadable, DefaultParamsWritable):
    """Turn each map of counts into words that stand for them.

    A value counted n times gives its word 1 + log2(n) times, rounded down, so that counting words
    yields a log-scaled count. An empty word in each row keeps a vocabulary from being empty.
    """

    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, outputCols=outputCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        words = lambda counts: F.flatten(F.transform(F.map_entries(counts), lambda e: F.array_repeat(e["key"], F.length(F.bin(e["value"])))))
        return df.withColumns({o: F.concat(F.array(F.lit("")), F.coalesce(words(F.col(i)), F.array().cast("array<string>")))
                               for i, o in zip(*self._io(), strict=True)})


def preprocess_pipeline(numeric: list[str], categorical: list[str], exact_median: bool = True,
                        features_col: str = "features", counts: list[str] | None = None,
                        complete: list[str] | None = None, vectors: list[str] | None = None) -> Pipeline:
    """Fill null categories with 'Missing' and index them by frequency (unseen values take the
    last index, whose one-hot slot is the dropped one, so they encode as all zeros);
    median-impute and standardise numerics; turn maps of counts (``counts``) into sparse vectors
    with a slot per value; assemble one vector, categoricals first. Without any column the vector
    holds a constant, so that a model predicts the share of its label.

    Numerics listed in ``complete`` have no nulls in any row, so no median is sought for them.
    ``vectors`` are columns that hold vectors already; they come last."""
    stages = []
    if categorical:
        stages += [FillText(categorical, "Missing"),
                   StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical],
                                 stringOrderType="frequencyDesc", handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__ohe" for c in categorical],
                                 dropLast=True)]
    if numeric:
        filled = {c: f"{c}__imp" for c in numeric if c not in (complete or [])}
        if filled:
            stages.append(MedianImputer(list(filled), list(filled.values()), approximate=not exact_median))
        stages.append(Standardizer([filled.get(c, c) for c in numeric], [f"{c}__std" for c in numeric], ddof=0))
    counts = list(counts or [])
    if counts:
        stages.append(CountWords(counts, [f"{c}__words" for c in counts]))
        stages += [CountVectorizer(inputCol=f"{c}__words", outputCol=f"{c}__tf") for c in counts]
    assembled = [f"{c}__ohe" for c in categorical] + [f"{c}__std" for c in numeric] + [f"{c}__tf" for c in counts] + list(vectors or [])
    if not assembled:
        stages.append(SQLTransformer(statement="SELECT *, 0.0D AS constant__std FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=assembled or ["constant__std"], outputCol=features_col, handleInvalid="keep"))
    return Pipeline(stages=stages)


def feature_slot_names(df: DataFrame, features_col: str = "features") -> DataFrame:
    """``(slot, feature, source_col)`` read from the assembled vector's attribute metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    attrs = []
    for group in meta.get("attrs", {}).values():
        attrs += group
    rows = []
    for a in sorted(attrs, key=lambda a: a["idx"]):
        name = a.get("name", f"slot_{a['idx']}")
        src = name.split("__")[0]
        label = name.replace("__ohe_", "=").replace("__tf_", "=").replace("__std", "")
        rows.append((int(a["idx"]), label, src))
    return df.sparkSession.createDataFrame(rows, "slot int, feature string, source_col string")
