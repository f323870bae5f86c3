"""Multi-hot encoding of the most frequent items of a list column."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    lit,
    nullif,
    posexplode_outer,
    row_number,
    sort_array,
    transform,
)

from shelfspark.functions.lists import clean_items, decode_list_text
from shelfspark.functions.literals import constant, create_literal_df
from shelfspark.functions.text import slug
from shelfspark.ml.stages.base import (
    Stage,
    column,
    indicator,
    declare_param,
    with_width_metadata,
)
from shelfspark.operators.ranking import top_k


def top_items(df: DataFrame, items: Column | str, k: int, prefix: str) -> DataFrame:
    """Return the top ``k`` items by ``occurrences``, with their rank in ``place``.

    ``row_count`` is the number of rows containing the item. ``feature_name`` is the prefix plus
    the item's slug, suffixed with ``__2``, ``__3`` and so on when names collide.
    """
    sorted_df = df.select(sort_array(items).alias("items"))
    # With an inner explode, Spark would recompute the arrays just to filter out the empty ones.
    exploded_df = sorted_df.select(
        "items", posexplode_outer("items").alias("index", "item")
    )
    is_first = ~F.col("item").eqNullSafe(get("items", F.col("index") - 1))
    items_df = exploded_df.filter("index IS NOT NULL").select(
        "item", is_first.alias("is_first")
    )
    counts_df = items_df.groupBy("item").agg(
        count("*").alias("occurrences"), count_if("is_first").alias("row_count")
    )
    top_df = top_k(counts_df, [desc("occurrences"), "item"], k)
    named_df = top_df.withColumn("name", concat(lit(prefix), slug("item")))
    collision_rank = row_number().over(Window.partitionBy("name").orderBy("place"))
    return named_df.withColumn("clash", collision_rank).select(
        "place",
        "item",
        concat_ws("__", "name", nullif("clash", lit(1))).alias("feature_name"),
        "occurrences",
        "row_count",
    )


class _TopItemsParams(Stage, HasInputCol, HasOutputCol):
    keep = declare_param("keep", "how many items get an indicator")
    prefix = declare_param("prefix", "how the names of the indicators begin")
    defaults = {"keep": 50, "prefix": "item_"}

    def items_of(self, df: DataFrame) -> Column:
        """Return the stripped, non-blank items of the input array or string-encoded list."""
        col = column(self["inputCol"])
        is_string = dict(df.dtypes)[self["inputCol"]] == "string"
        return clean_items(
            decode_list_text(col) if is_string else col.cast("array<string>")
        )


class TopItemsEncoder(Estimator, _TopItemsParams):
    """Learns the :func:`top_items` of a column. Duplicates within a row are all counted."""

    def _fit(self, dataset: DataFrame) -> "TopItemsEncoderModel":
        top_df = top_items(
            dataset, self.items_of(dataset), self["keep"], self["prefix"]
        )
        item_name_pairs = [
            [row.item, row.feature_name] for row in sorted(top_df.collect())
        ]
        return self._copyValues(TopItemsEncoderModel(named=item_name_pairs))


class TopItemsEncoderModel(Model, _TopItemsParams):
    """Encodes a row's distinct items as indicators. Out-of-vocabulary items are ignored."""

    named = declare_param(
        "named", "each item with its indicator's name, by falling frequency"
    )

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of every indicator."""
        rows = [
            {"position": i, "name": name} for i, (_, name) in enumerate(self["named"])
        ]
        return create_literal_df(
            SparkSession.active(), rows, "position int, name string"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name_by_item = dict(self["named"])
        output_col = self["outputCol"]
        items, names = (
            constant(list(values), "array<string>")
            for values in (name_by_item, name_by_item.values())
        )
        positions = transform(
            self.items_of(dataset), lambda item: array_position(items, item) - 1
        )
        active_positions = sort_array(
            array_distinct(array_remove(positions.cast("array<int>"), -1))
        )
        indicators = transform(
            active_positions, lambda pos: indicator(pos, get(names, pos))
        )
        return with_width_metadata(
            dataset.withColumn(output_col, indicators), output_col, len(name_by_item)
        )
