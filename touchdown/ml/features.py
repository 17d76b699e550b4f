"""Compiling the input specification into feature columns.

Steps, in order: normalise missing markers, impute (constants, then
columns in dependency order), apply runway constraints, compute
durations, encode.  Encoders are fitted on training rows only: learned
vocabularies and the class lookup's categories are the only values
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.time import seconds_between
from touchdown.ml.spec import DEFAULT_INPUTS, InputSpec, core_inputs, durations, string_inputs
from touchdown.operators.relational import not_null_all


def normalize_missing(df: DataFrame, spec: Sequence[InputSpec] = DEFAULT_INPUTS, markers: Sequence[str] = ("",),
                      nan_columns: Sequence[str] = ("seconds_to_arrival_runway_best_time",)) -> DataFrame:
    """String inputs equal to a marker become null; NaN becomes null in the named numeric columns."""
    changes = {}
    for c in string_inputs(spec):
        if c in df.columns:
            changes[c] = F.when(F.col(c).isin(list(markers)), F.lit(None).cast("string")).otherwise(F.col(c))
    for c in nan_columns:
        if c in df.columns:
            changes[c] = F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))
    return df.withColumns(changes)


def impute_constants(df: DataFrame, spec: Sequence[InputSpec] = DEFAULT_INPUTS) -> DataFrame:
    """Fill string inputs with their constant (``UNKN``)."""
    return df.fillna({i.name: i.fill_value for i in spec if i.fill_value is not None and i.name in df.columns})


def impute_from_columns(df: DataFrame, spec: Sequence[InputSpec] = DEFAULT_INPUTS) -> DataFrame:
    """Fill inputs from other columns, in specification order, each using already-filled values."""
    for i in spec:
        if i.impute_from and i.name in df.columns:
            df = df.withColumn(i.name, F.coalesce(F.col(i.name), F.col(i.impute_from)))
    return df


def apply_runway_constraint(df: DataFrame, runways: Sequence[str], spec: Sequence[InputSpec] = DEFAULT_INPUTS,
                            ) -> DataFrame:
    """Values of runway inputs outside the runway list become the fill value."""
    for i in spec:
        if i.include_runways and i.name in df.columns:
            df = df.withColumn(i.name, F.when(F.col(i.name).isin(list(runways)), F.col(i.name))
                               .otherwise(F.lit(i.fill_value)))
    return df


def add_durations(df: DataFrame, spec: Sequence[InputSpec] = DEFAULT_INPUTS) -> DataFrame:
    """The duration features, end minus start in fractional seconds."""
    return df.withColumns({d.name: seconds_between(d.start, d.end) for d in durations(spec)})


def one_hot_fixed(col: Column, categories: Sequence[str]) -> list[Column]:
    """1 where ``col`` equals the category exactly, else 0 (null included)."""
    return [F.coalesce((col == F.lit(c)).cast("int"), F.lit(0)) for c in categories]


def one_hot_long(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], categories: Sequence[str],
                 category_name: str = "runway") -> DataFrame:
    """Long form of a fixed one-hot: one row per key, input and category with ``value``."""
    cats = F.array(*[F.lit(c) for c in categories])
    entries = F.array(*[F.struct(F.lit(i).alias("input_name"), F.col(i).alias("__v")) for i in inputs])
    staged = df.select(*keys, F.explode(entries).alias("__e")).select(*keys, "__e.input_name", "__e.__v")
    staged = staged.select("*", F.explode(cats).alias(category_name))
    return staged.select(*keys, "input_name", category_name,
                         F.coalesce((F.col("__v") == F.col(category_name)).cast("int"), F.lit(0)).alias("value"))


def learn_vocabulary(train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Distinct values per input among training rows, indexed in binary string order."""
    entries = F.array(*[F.struct(F.lit(i).alias("input_name"), F.col(i).alias("category")) for i in inputs])
    vals = (train.select(F.explode(entries).alias("e")).select("e.input_name", "e.category")
            .where(F.col("category").isNotNull()).distinct())
    w = Window.partitionBy("input_name").orderBy(F.col("category").asc())
    return vals.select("input_name", "category", (F.row_number().over(w) - 1).cast("int").alias("category_index"))


def attach_class(df: DataFrame, class_map: DataFrame, type_col: str = "aircraft_type",
                 out_col: str = "aircraft_class", max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Aircraft class by exact type key; unknown types and null categories give null.

    The lookup is broadcast after its row count is checked; beyond the
    limit the join shuffles instead.
    """
    from touchdown.operators.lookup import lookup_join

    lookup = class_map.select(F.col("aircraft_type").alias("__type"), F.col("category").alias(out_col))
    return lookup_join(df, lookup, F.col(type_col) == F.col("__type"), "left", max_broadcast_rows).drop("__type")


@dataclass
class FittedFeatures:
    """Learned encoders: vocabularies per input, runway list and class categories.

    ``numeric`` names further columns that are features as they are, null counting as 0.
    """

    vocab: dict[str, list[str]]
    runways: list[str]
    classes: list[str]
    spec: Sequence[InputSpec] = field(default=DEFAULT_INPUTS)
    flag_nulls: bool = True
    numeric: tuple[str, ...] = ()

    def feature_columns(self) -> list[tuple[str, Column]]:
        """(name, expression) of every model feature, in a fixed order."""
        out = []
        for d in durations(self.spec):
            out.append((d.name, F.coalesce(F.col(d.name), F.lit(0.0))))
            if self.flag_nulls:
                out.append((f"{d.name}__missing", F.col(d.name).isNull().cast("double")))
        for i in self.spec:
            if i.encoder == "onehot_runways":
                out += [(f"{i.name}={r}", e.cast("double")) for r, e in
                        zip(self.runways, one_hot_fixed(F.col(i.name), self.runways))]
            elif i.encoder == "onehot_learned":
                cats = self.vocab.get(i.name, [])
                out += [(f"{i.name}={c}", e.cast("double")) for c, e in zip(cats, one_hot_fixed(F.col(i.name), cats))]
            elif i.encoder == "aircraft_class":
                out += [(f"aircraft_class={c}", e.cast("double")) for c, e in
                        zip(self.classes, one_hot_fixed(F.col("aircraft_class"), self.classes))]
        return out + [(n, F.coalesce(F.col(n).cast("double"), F.lit(0.0))) for n in self.numeric]

    def names(self) -> list[str]:
        return [n for n, _ in self.feature_columns()]

    def transform(self, df: DataFrame, out_col: str = "features") -> DataFrame:
        """Add the assembled feature vector (dense, fixed order)."""
        from pyspark.ml.functions import array_to_vector

        cols = [e for _, e in self.feature_columns()]
        return df.withColumn(out_col, array_to_vector(F.array(*[c.cast("double") for c in cols])))


def prepare_inputs(df: DataFrame, runways: Sequence[str], class_map: DataFrame | None,
                   spec: Sequence[InputSpec] = DEFAULT_INPUTS, markers: Sequence[str] = ("",)) -> DataFrame:
    """Normalise, impute, constrain, add durations and the aircraft class."""
    out = normalize_missing(df, spec, markers)
    out = impute_constants(out, spec)
    out = impute_from_columns(out, spec)
    out = apply_runway_constraint(out, runways, spec)
    out = add_durations(out, spec)
    if class_map is not None and any(i.encoder == "aircraft_class" for i in spec):
        out = attach_class(out, class_map)
    return out


def fit_features(train: DataFrame, runways: Sequence[str], class_map: DataFrame | None,
                 spec: Sequence[InputSpec] = DEFAULT_INPUTS, flag_nulls: bool = True,
                 numeric: Sequence[str] = ()) -> FittedFeatures:
    """Learn vocabularies from training rows (already prepared) and the class categories."""
    learned = [i.name for i in spec if i.encoder == "onehot_learned"]
    vocab: dict[str, list[str]] = {n: [] for n in learned}
    if learned:
        for r in learn_vocabulary(train, learned).orderBy("input_name", "category_index").collect():
            vocab[r.input_name].append(r.category)
    classes = []
    if class_map is not None:
        classes = [r.category for r in class_map.where(F.col("category").isNotNull())
                   .select("category").distinct().orderBy("category").collect()]
    return FittedFeatures(vocab, list(runways), classes, spec, flag_nulls, tuple(numeric))


def valid_inputs(spec: Sequence[InputSpec] = DEFAULT_INPUTS) -> Column:
    """True where every core input is present."""
    return not_null_all(core_inputs(spec))
