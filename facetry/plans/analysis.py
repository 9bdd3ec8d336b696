"""What the data of a release says: accuracy of predictions, resistance by group, and column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.functions.values import read_number
from facetry.operators.facets import WARN_MAX
from facetry.plans.deliveries import latest_tests


def prediction_accuracy(predictions: DataFrame, tests: DataFrame) -> DataFrame:
    """How well predictions agree with the latest tests of the same samples, per antibiotic.

    A test counts if its sample has predictions at all and its result is
    "resistant" or "susceptible" in any case.  It was predicted resistant if
    the sample has a prediction for its antibiotic.  Shares without a divisor are null.
    """
    predicted = predictions.groupBy("BioSample_ID").agg(F.collect_set("antibiotic_ontology").alias("predicted"))
    counted = latest_tests(tests, ["resistance_phenotype"]).withColumn("result", F.lower("_test.resistance_phenotype"))
    judged = counted.where(F.col("result").isin("resistant", "susceptible")).join(predicted, "BioSample_ID").select(
        "antibiotic_ontology", (F.col("result") == "resistant").alias("resistant"), F.array_contains("predicted", F.col("antibiotic_ontology")).alias("hit")
    )
    resistant, hit = F.col("resistant"), F.col("hit")
    outcomes = {"true_positives": resistant & hit, "false_negatives": resistant & ~hit, "false_positives": ~resistant & hit, "true_negatives": ~resistant & ~hit}
    counts = judged.groupBy("antibiotic_ontology").agg(*[F.count_if(held).alias(name) for name, held in outcomes.items()])
    share = lambda part, other: F.try_divide(F.col(part).cast("double"), F.col(part) + F.col(other))
    return counts.withColumns({"sensitivity": share("true_positives", "false_negatives"), "specificity": share("true_negatives", "false_positives")})


def resistance_summary(tests: DataFrame) -> DataFrame:
    """Tested and resistant samples per antibiotic, in total and by species, country and year.

    ``level`` is the number of grouping columns in use; the others are null.
    The latest test of each sample and antibiotic counts, if it has a result.
    The finest level is counted first and summed up for the others.
    """
    groups = ["species", "country", "collection_year"]
    found = latest_tests(tests, ["resistance_phenotype", *groups]).where("_test.resistance_phenotype IS NOT NULL")
    finest = found.groupBy("antibiotic_ontology", F.trim("_test.species").alias("species"), "_test.country", "_test.collection_year").agg(
        F.count(F.lit(1)).alias("tested"), F.count_if(F.lower("_test.resistance_phenotype") == "resistant").alias("resistant")
    )
    sets = [["antibiotic_ontology", *groups[:n]] for n in range(len(groups) + 1)]
    unused = reduce(lambda a, b: a + b, (F.grouping(c).cast("int") for c in groups))
    summed = finest.groupingSets([[F.col(c) for c in s] for s in sets], "antibiotic_ontology", *groups).agg(
        (F.lit(len(groups)) - unused).alias("level"), F.sum("tested").alias("tested"), F.sum("resistant").alias("resistant")
    )
    return summed.select("antibiotic_ontology", "level", *groups, "tested", "resistant", (F.col("resistant") / F.col("tested")).alias("resistant_share"))


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Size, nulls, distinct values and number range of every column of every dataset.

    One scan of a dataset turns its rows into (column, value) entries, which
    are counted with a partial aggregation; the profile is made of the
    distinct values.  Text that reads as a number counts as one, lists and
    time stamps never do.  ``suits_select_list`` marks columns with few
    enough values for a selectable list.
    """
    parts = []
    for source, df in datasets.items():
        fields = df.schema.fields
        text = lambda f: F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`").cast("string")
        entries = F.array(*[F.struct(F.lit(i).alias("at"), text(f).alias("value")) for i, f in enumerate(fields)])
        values = df.select(F.explode(entries).alias("e")).groupBy("e.at", "e.value").agg(F.count(F.lit(1)).alias("n"))
        never = [i for i, f in enumerate(fields) if isinstance(f.dataType, (T.ArrayType, T.TimestampType, T.TimestampNTZType, T.DateType))]
        values = values.withColumn("number", F.when(~F.col("at").isin(never), read_number(F.col("value"))))
        total = lambda held: F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0))
        profile = values.groupBy("at").agg(
            F.sum("n").alias("row_count"), total(F.col("value").isNull()).alias("null_count"), F.count("value").alias("distinct_count"),
            total(F.col("number").isNotNull()).alias("number_count"), F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        )
        listed = df.sparkSession.createDataFrame([(i, f.name, isinstance(f.dataType, T.ArrayType)) for i, f in enumerate(fields)], "at int, name string, is_list boolean")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count", "number_count")]
        joined = listed.join(profile, "at", "left").select(F.lit(source).alias("source"), "name", *counts, "min_number", "max_number", "is_list")
        parts.append(joined.withColumn("suits_select_list", ~F.col("is_list") & F.col("distinct_count").between(1, WARN_MAX)).drop("is_list"))
    return reduce(DataFrame.unionByName, parts)
