"""Resample sources to target weights using Poisson sampling.

Each source gets the sampling rate that scales it to its target size. Each document's copy count is
then drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of
the document. The sample is therefore deterministic across task retries and reruns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.frames import let, join_lookup, sanitize_text
from tallywatch.sources.scratch import Scratch

_UNIFORM_BITS = 53


def _target_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        if temperature <= 0:
            raise ValueError("The temperature must be positive")
        return F.pow("size", 1 / temperature)
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("No weight may be negative, and one must be positive")
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(source_weights)), F.lit(list(source_weights.values()))
    )
    weight = F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map.cast("map<string, double>"), "source")
    )
    return F.coalesce(weight, F.lit(0.0))


def compute_sampling_rates(
    doc_sizes_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Sum document `size` by `source` and add each source's target `share` and sampling `rate`."""
    sources_df = Scratch(doc_sizes_df.sparkSession).materialize(
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", _target_weight(weights, temperature))
    )
    corpus_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (corpus_size or 0)) / F.col("size")
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def _poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build a Poisson CDF per source: the `cumulative` probabilities of counts from `fewest` up.

    Each table spans nine standard deviations on either side of the mean, which covers every 53-bit
    uniform sample. It is built from log ratios of consecutive probabilities to avoid underflow.
    """
    rate = F.col("rate")
    half_width = 9 * F.sqrt("rate")
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width) + 20
    )
    cumulative_window = Window.partitionBy("key").orderBy("count")
    ratio = rate / F.greatest("count", F.lit(1))
    masses_df = (
        rates_df.where(rate > 0)
        .select(
            F.xxhash64("source").alias("key"), "rate", F.explode(counts).alias("count")
        )
        .withColumn("mass", F.exp(F.sum(F.log(ratio)).over(cumulative_window)))
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .groupBy("key")
        .agg(
            F.min("count").alias("fewest"),
            F.max("mass").alias("total"),
            F.sort_array(F.collect_list("mass")).alias("masses"),
        )
    )
    cdf = F.transform("masses", lambda mass: mass / F.col("total"))
    return masses_df.select("key", "fewest", cdf.alias("cumulative"))


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    size_col: str | None = None,
) -> DataFrame:
    """Upsample or downsample each source to its target share, and randomize the document order.

    Shares follow `weights`, normalized over the sources present; a source without a weight is
    dropped. Without `weights`, shares are proportional to size ** (1 / `temperature`). The expected
    output size is `epochs` times the corpus size. A document's size is its text length in bytes, or
    the value of `size_col`, such as a token count; sizes that are null or below 1 count as 1.

    Adds a zero-based `copy` index and a `shuffle_key` that the result is sorted by. Null sources
    are treated as one source. Rows with the same id, source and text get the same number of copies.
    """
    doc_size = F.col(size_col) if size_col else F.octet_length(sanitize_text(text_col))
    keyed_df = docs_df.select(
        F.struct("*").alias("row"),
        F.col(source_col).cast("string").alias("source"),
        F.greatest(doc_size.cast("double"), F.lit(1.0)).alias("size"),
        F.xxhash64(F.lit(seed), id_col, source_col, text_col).alias("draw"),
    ).withColumn("key", F.xxhash64("source"))
    cdf_df = _poisson_tables(
        compute_sampling_rates(keyed_df, weights, temperature, epochs)
    )

    uniform = F.shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    cdf_index = let(
        uniform, lambda u: F.size(F.filter("cumulative", lambda bound: bound <= u))
    )
    copies = F.array_repeat("draw", (F.col("fewest") + cdf_index).cast("int"))
    row = (
        F.col("row")
        .withField("copy", F.col("pos"))
        .withField("shuffle_key", F.xxhash64("col", "pos"))
    )
    scratch = Scratch(docs_df.sparkSession)
    return (
        join_lookup(keyed_df, cdf_df, "key", scratch, width=F.size("cumulative"))
        .select("row", F.posexplode(copies))
        .select(row.alias("row"))
        .select("row.*")
        .orderBy("shuffle_key")
    )
