"""Suggest links between new vendor ids and the old ids they replace.

Pairs are scored with probabilistic record linkage (Fellegi and Sunter, 1969). The prior is the
chance that this new vendor, out of all that started at the time, is the old vendor's successor.
Each matching feature is then weighted by its rarity, so scores are comparable across dataset sizes.

Blocking gives the same result as comparing all pairs. A pair's odds depend only on the old vendor,
the month and the rarest matching feature of each field (item, amount, day, terms). Vendors are
therefore blocked on every combination of at most one feature per field, and a block of any size
needs only its best old vendor for each day of the month. The cost is linear in the vendor count.

A vendor belongs to hundreds of blocks, nearly all of which hold only old or only new vendors.
Blocking therefore runs in two stages. The coarse key (`venue`) covers month, item and amount. The
full key (`meeting`) adds day and terms, and is built only for coarse keys present on both sides.
"""

from collections.abc import Sequence
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import month_index
from tallywatch.functions.money import Cents
from tallywatch.models.history import take_latest, upper_median
from tallywatch.operators.cadence import most_common_day
from tallywatch.operators.firms import resolve_linked_vendors
from tallywatch.operators.lines import billed_lines
from tallywatch.operators.skew import (
    HotKeys,
    salted_join,
    repartition_by_keys,
    get_shuffle_partition_count,
)
from tallywatch.operators.spend import billed_months
from tallywatch.schemas import ITEM, VENDOR
from tallywatch.sources.scratch import Scratch, materialize

# Minimum match probability for suggesting a link.
MIN_SCORE = 0.7

_SCORE_DIGITS = 3
_SIGNATURE_SIZE = 8
# Prior probability that a vendor that stops billing continues under a new id.
_RENAME_PRIOR = 0.2
# Smooths feature frequencies in small datasets by adding this many typical vendors.
_VENDOR_PSEUDOCOUNT = 50
# Odds multiplier applied when a field is known for both vendors but none of its features match.
_MISMATCH_FACTORS = {"item": 0.02, "amount": 0.15, "day": 0.3, "terms": 0.2}
_VENUE_ASPECTS = ("item", "amount")
_OTHER_ASPECTS = ("day", "terms")
# Sentinels that replace a matching feature: the new vendor's field has any value, or is null.
_ANY_KNOWN, _UNKNOWN = 1, 0


class _MatchFeature(NamedTuple):
    aspect: str
    value: Column
    kept_when_renamed: float
    typical_share: float


def _match_features(amount: Column) -> dict[str, _MatchFeature]:
    """Define a profile's match features. Two offset sets of bins let most close values match."""
    features = {
        "cents": _MatchFeature("amount", amount, 0.5, 0.001),
        "day": _MatchFeature("day", F.col("usual_day"), 0.6, 0.04),
        "terms": _MatchFeature("terms", F.col("terms"), 0.85, 0.25),
        "basket": _MatchFeature("item", F.col("signature"), 0.5, 0.02),
    }
    for n in range(2):
        features[f"price{n}"] = _MatchFeature(
            "amount", F.floor(2 * F.log(amount) + n / 2), 0.4, 0.1
        )
        features[f"days{n}"] = _MatchFeature(
            "day", F.floor(F.col("usual_day") / 6 + n / 2), 0.2, 0.2
        )
    for n in range(_SIGNATURE_SIZE):
        features[f"item{n}"] = _MatchFeature("item", F.col("signature")[n], 0.9, 0.02)
    return features


def _aggregate_billing_patterns(
    invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    invoices = invoices.where(F.col(VENDOR).isNotNull())
    avg_amount = Cents.of("spend_cents").dollars(F.col("invoice_count"))
    charge = F.when(avg_amount > 0, F.struct("month_start", avg_amount.alias("amount")))
    amounts = F.sort_array(F.collect_list(charge))["amount"]
    first = F.min("first_invoice_date")
    last = F.max("last_invoice_date")
    cycle = F.coalesce(
        F.try_divide(F.datediff(last, first), F.sum("invoice_count") - 1), F.lit(30)
    )
    cadence = (
        billed_months(invoices)
        .groupBy(VENDOR)
        .agg(
            first.alias("first_date"),
            last.alias("last_date"),
            (1.5 * F.least(cycle, F.lit(366)) + 21).cast("int").alias("longest_pause"),
            most_common_day().alias("usual_day"),
            upper_median(F.slice(amounts, 1, 3)).alias("opening_amount"),
            upper_median(take_latest(amounts, 3)).alias("closing_amount"),
        )
    )
    terms = invoices.groupBy(VENDOR).agg(
        F.mode(F.datediff("due_date", "invoice_date"), deterministic=True).alias(
            "terms"
        )
    )
    minhashes = [
        F.min(F.xxhash64("item", F.lit(seed))) for seed in range(_SIGNATURE_SIZE)
    ]
    signatures = (
        billed_lines(invoices, line_items.select("invoice_id", ITEM).dropna())
        .withColumn("item", F.xxhash64(ITEM))
        .groupBy(VENDOR)
        .agg(F.array(*minhashes).alias("signature"))
    )
    return cadence.join(terms, VENDOR).join(signatures, VENDOR, "left")


def vendor_profiles(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return each vendor's dates, hashed `opening` and `closing` features, and feature counts.

    `holders` maps each closing feature to the number of vendors that have it. `newcomers` is the
    number of vendors that started in the same month.
    """

    def hash_features(amount_col: str) -> Column:
        values = {
            name: feature.value
            for name, feature in _match_features(F.col(amount_col)).items()
        }
        return F.struct(
            *(
                F.when(x.isNotNull(), F.xxhash64(F.lit(n), x)).alias(n)
                for n, x in values.items()
            )
        )

    vendors = materialize(
        _aggregate_billing_patterns(invoices, line_items).select(
            VENDOR,
            "first_date",
            "last_date",
            "longest_pause",
            month_index("first_date").alias("first_month"),
            hash_features("opening_amount").alias("opening"),
            hash_features("closing_amount").alias("closing"),
        )
    )
    features = vendors.select(
        VENDOR, F.explode(F.array("closing.*")).alias("trait")
    ).dropna()
    feature_counts = (
        salted_join(
            features, materialize(features.groupBy("trait").count()), ["trait"], "left"
        )
        .groupBy(VENDOR)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trait", "count"))).alias(
                "holders"
            )
        )
    )
    cohort_sizes = vendors.groupBy("first_month").agg(F.count("*").alias("newcomers"))
    profiles = salted_join(vendors, cohort_sizes, ["first_month"]).join(
        feature_counts, VENDOR
    )
    return profiles.withColumn("vendors", F.lit(vendors.count()))


def _match_factors(old: Column, field: str) -> dict[str, Column]:
    """Return the odds multiplier for a match on each feature of `field`."""
    factors = {}
    for name, feature in _match_features(F.lit(None)).items():
        if feature.aspect == field:
            other_vendor_count = (
                F.try_element_at(old["holders"], old["closing"][name]) - 1
            )
            frequency = (
                other_vendor_count + _VENDOR_PSEUDOCOUNT * feature.typical_share
            ) / (old["vendors"] + _VENDOR_PSEUDOCOUNT)
            factors[name] = feature.kept_when_renamed / frequency
    return factors


def _blocking_options(profile: Column, side: str, field: str) -> Column:
    """Return the features of `field` to block a vendor on, or null if the field is unknown.

    Each option's `factor` is the odds multiplier for a match when this vendor is the predecessor.
    """
    features = profile[side]
    factors = _match_factors(profile, field)
    is_needed = dict.fromkeys(factors, F.lit(True))
    if field == "item":
        # Equal signatures match on every item, so an item unique to a signature adds no candidates.
        counts = {
            name: F.try_element_at(profile["holders"], features[name])
            for name in factors
        }
        is_needed |= {
            name: counts[name] > counts["basket"]
            for name in factors
            if name != "basket"
        }
        factors["basket"] = F.greatest(*factors.values())
    options = (
        F.when(is_needed[name], _blocking_option(features[name], factors[name]))
        for name in factors
    )
    return F.when(
        features[next(iter(factors))].isNotNull(), F.array_compact(F.array(*options))
    )


def _blocking_option(feature: Column | int, factor: Column | float) -> Column:
    return F.struct(
        F.lit(feature).cast("long").alias("trait"), F.lit(factor).alias("factor")
    )


def _with_blocking_options(
    profiles: DataFrame, side: str, *columns: Column | str
) -> DataFrame:
    options = (
        _blocking_options(F.col("profile"), side, field).alias(field)
        for field in _MISMATCH_FACTORS
    )
    return profiles.withColumn("profile", F.struct("*")).select(*columns, *options)


def _expand_blocking_options(successors: DataFrame, fields: Sequence[str]) -> DataFrame:
    for field in fields:
        features = F.array_append(F.col(field)["trait"], F.lit(_ANY_KNOWN).cast("long"))
        successors = successors.withColumn(
            field, F.explode(F.coalesce(features, F.array(F.lit(_UNKNOWN))))
        )
    return successors


def _successor_blocking_keys(new_vendors: DataFrame) -> DataFrame:
    """Return one row per `new` vendor and coarse blocking key (`venue`).

    `days` is a bitmask with only the bit for the vendor's start day set.
    """
    return _expand_blocking_options(new_vendors, _VENUE_ASPECTS).withColumns(
        {
            "days": F.pow(2, F.dayofmonth("first_date")).cast("long"),
            "venue": F.xxhash64("month", *_VENUE_ASPECTS),
        }
    )


def _expand_viable_options(
    predecessors: DataFrame, fields: Sequence[str], min_score: float
) -> DataFrame:
    """Explode the options for `fields`, pruning rows whose score cannot round to `min_score`."""
    order = [*_VENUE_ASPECTS, *_OTHER_ASPECTS]
    for field in fields:
        max_factors = (
            F.col(f"{remaining}_ceiling")
            for remaining in order[order.index(field) + 1 :]
        )
        max_odds = prod(max_factors, start=F.col("odds"))
        predecessors = (
            predecessors.withColumn(field, F.explode(field))
            .withColumn("odds", F.col("odds") * F.col(field)["factor"])
            .where(max_odds / (1 + max_odds) >= min_score - 10**-_SCORE_DIGITS)
        )
    return predecessors


def _predecessor_blocking_keys(
    old_vendors: DataFrame, new_vendors: DataFrame, min_score: float
) -> DataFrame:
    """Return each `old` vendor's coarse blocking keys whose rounded score can reach `min_score`.

    Bit n of `days` is set if a successor may start on day n of the key's month.
    """
    cohorts = new_vendors.groupBy("month", "newcomers").agg(
        *(
            F.bool_or(F.isnull(field)).alias(f"{field}_lacking")
            for field in _MISMATCH_FACTORS
        )
    )
    first = F.date_add("last_date", 1)
    last = F.date_add("last_date", "longest_pause")
    first_day = F.when(
        F.col("month") == month_index(first), F.dayofmonth(first)
    ).otherwise(1)
    last_day = F.when(
        F.col("month") == month_index(last), F.dayofmonth(last)
    ).otherwise(31)
    predecessors = (
        old_vendors.withColumn(
            "month", F.explode(F.sequence(month_index(first), month_index(last)))
        )
        .join(F.broadcast(cohorts), "month")
        .withColumn("days", (F.pow(2, last_day + 1) - F.pow(2, first_day)).cast("long"))
        .withColumn("odds", _prior_odds(F.col("newcomers"), F.col("longest_pause")))
    )
    for field, mismatch_factor in _MISMATCH_FACTORS.items():
        fallback_options = F.array(
            _blocking_option(
                _ANY_KNOWN, F.when(F.isnull(field), 1.0).otherwise(mismatch_factor)
            ),
            F.when(F.col(f"{field}_lacking"), _blocking_option(_UNKNOWN, 1.0)),
        )
        options = F.concat(
            F.coalesce(field, F.array()), F.array_compact(fallback_options)
        )
        predecessors = predecessors.withColumn(field, options)
        predecessors = predecessors.withColumn(
            f"{field}_ceiling", F.array_max(F.col(field)["factor"])
        )

    coarse_key = F.xxhash64(
        "month", *(F.col(field)["trait"] for field in _VENUE_ASPECTS)
    )
    return _expand_viable_options(predecessors, _VENUE_ASPECTS, min_score).withColumn(
        "venue", coarse_key
    )


def _filter_shared_blocking_keys(
    keys: DataFrame, id_col: str, other_keys: DataFrame
) -> DataFrame:
    """Keep rows whose coarse blocking key appears in `other_keys` with overlapping `days`."""
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
    other_days = (
        other_keys.groupBy("venue")
        .agg(F.bit_or("days").alias("their_days"))
        .hint("merge")
    )
    joined = salted_join(keys.select(id_col, "venue", "days"), other_days, ["venue"])
    return joined.where("(days & their_days) != 0").drop("their_days")


def _build_candidate_blocks(
    profiles: DataFrame, min_score: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the full blocking keys of `new` and `old` vendors, limited to shared coarse keys."""
    profiles = repartition_by_keys(profiles, VENDOR)
    new_cols = (
        F.col(VENDOR).alias("new"),
        F.col("first_month").alias("month"),
        "first_date",
        "newcomers",
    )
    old_cols = F.col(VENDOR).alias("old"), "last_date", "longest_pause"
    new_vendors = scratch.materialize(
        _with_blocking_options(profiles, "opening", *new_cols)
    )
    old_vendors = scratch.materialize(
        _with_blocking_options(profiles, "closing", *old_cols)
    )
    successors = _successor_blocking_keys(new_vendors)
    predecessors = _predecessor_blocking_keys(old_vendors, new_vendors, min_score)
    old_keys = scratch.materialize(
        _filter_shared_blocking_keys(predecessors, "old", successors)
    )
    new_keys = scratch.materialize(
        _filter_shared_blocking_keys(successors, "new", old_keys)
    )

    # Collect keys per vendor before joining, to avoid shuffling the option arrays once per key.
    def with_shared_keys(vendors: DataFrame, id_col: str, keys: DataFrame) -> DataFrame:
        vendor_keys = (
            repartition_by_keys(keys, id_col)
            .groupBy(id_col)
            .agg(F.collect_list("venue").alias("venues"))
        )
        return vendors.join(vendor_keys.hint("merge"), id_col)

    is_shared_key = F.array_contains("venues", F.col("venue"))
    successors = _successor_blocking_keys(
        with_shared_keys(new_vendors, "new", new_keys)
    ).where(is_shared_key)
    predecessors = _predecessor_blocking_keys(
        with_shared_keys(old_vendors, "old", old_keys), new_vendors, min_score
    ).where(is_shared_key)
    features = (F.col(field)["trait"] for field in _OTHER_ASPECTS)
    return (
        _expand_blocking_options(successors, _OTHER_ASPECTS).select(
            "new",
            F.dayofmonth("first_date").alias("start_day"),
            F.xxhash64("venue", *_OTHER_ASPECTS).alias("meeting"),
        ),
        _expand_viable_options(predecessors, _OTHER_ASPECTS, min_score).select(
            "old", "odds", "days", F.xxhash64("venue", *features).alias("meeting")
        ),
    )


def _select_best_per_day(predecessors: DataFrame, *salt_cols: Column) -> DataFrame:
    """Keep the most likely old vendor for each block and day, leaving at most 31 rows per block."""
    rank_window = Window.partitionBy("meeting", *salt_cols).orderBy(
        F.desc("odds"), "old"
    )
    assigned_days = F.bit_or("days").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    available_days = F.bitwise_not(F.coalesce(assigned_days, F.lit(0)))
    return predecessors.withColumn(
        "days", F.col("days").bitwiseAND(available_days)
    ).where("days != 0")


def _find_candidate_pairs(profiles: DataFrame, min_score: float) -> DataFrame:
    """Pair each `new` vendor with its most likely `old` one, if the pair can reach `min_score`."""
    with Scratch(profiles.sparkSession) as scratch:
        successors, predecessors = map(
            scratch.materialize, _build_candidate_blocks(profiles, min_score, scratch)
        )
        if hot_keys := HotKeys.of(predecessors, ["meeting"]):
            hot_rows, other_rows = hot_keys.split(predecessors)
            salt = F.pmod(
                F.xxhash64("old"), get_shuffle_partition_count(profiles.sparkSession)
            )
            predecessors = other_rows.unionByName(_select_best_per_day(hot_rows, salt))
        return materialize(
            salted_join(
                successors,
                _select_best_per_day(predecessors).hint("merge"),
                ["meeting"],
            )
            .where(F.getbit("days", "start_day") == 1)
            .groupBy("new")
            .agg(F.min_by("old", F.struct(-F.col("odds"), "old")).alias("old"))
        )


def _prior_odds(cohort_size: Column, max_gap_days: Column) -> Column:
    return _RENAME_PRIOR / F.greatest(cohort_size * max_gap_days / 30, F.lit(1))


def _bayes_factors(old: Column, new: Column) -> dict[str, Column]:
    """Return each field's Bayes factor, based on the rarest feature the two profiles share."""
    evidence = {}
    for field, mismatch_factor in _MISMATCH_FACTORS.items():
        factors = _match_factors(old, field)
        matches = [old["closing"][name] == new["opening"][name] for name in factors]
        max_factor = F.greatest(
            *map(F.when, matches, factors.values()), F.lit(mismatch_factor)
        )
        evidence[field] = F.when(matches[-1].isNotNull(), max_factor).otherwise(1.0)
    return evidence


def select_best_predecessors(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score pairs of `new` and `old` vendor ids and keep the best per new id, then per old id."""

    def alias_profiles(role: str) -> DataFrame:
        return profiles.select(
            F.col(VENDOR).alias(role), F.struct("*").alias(f"{role}_profile")
        )

    old = F.col("old_profile")
    new = F.col("new_profile")
    evidence = {
        f"{field}_evidence": factor
        for field, factor in _bayes_factors(old, new).items()
    }
    scored = (
        pairs.join(alias_profiles("old"), "old")
        .join(alias_profiles("new"), "new")
        .where(
            F.datediff(new["first_date"], old["last_date"]).between(
                1, old["longest_pause"]
            )
        )
        .select(
            F.col("new").alias(VENDOR),
            F.col("old").alias("same_as_vendor_id"),
            old["last_date"].alias("stopped_on"),
            new["first_date"].alias("started_on"),
            *(factor.alias(name) for name, factor in evidence.items()),
            _prior_odds(new["newcomers"], old["longest_pause"]).alias("odds"),
        )
        .withColumn("odds", prod(map(F.col, evidence), start=F.col("odds")))
    )
    for key in (VENDOR, "same_as_vendor_id"):
        rank_window = Window.partitionBy(key).orderBy(
            F.desc("odds"), VENDOR, "same_as_vendor_id"
        )
        scored = scored.withColumn("place", F.row_number().over(rank_window)).where(
            "place = 1"
        )
    return scored.select(
        VENDOR,
        "same_as_vendor_id",
        F.round(F.col("odds") / (1 + F.col("odds")), _SCORE_DIGITS).alias("score"),
        "stopped_on",
        "started_on",
        *(F.round(name, 2).alias(name) for name in evidence),
    )


def score_successions(
    invoices: DataFrame, line_items: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Return each vendor's most likely former id, with its probability `score` and Bayes factors.

    Scores below `min_score` are pruned, which saves work without affecting the remaining rows.
    """
    profiles = materialize(vendor_profiles(invoices, line_items))
    scored = select_best_predecessors(
        _find_candidate_pairs(profiles, min_score), profiles
    )
    return scored.where(F.col("score") >= min_score)


def suggest_vendor_links(
    invoices: DataFrame,
    line_items: DataFrame,
    links: DataFrame,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return vendor pairs that score at least `min_score` and are not yet connected by `links`."""
    firms = resolve_linked_vendors(links).select(VENDOR, "firm_id")
    candidates = score_successions(invoices, line_items, min_score)
    return (
        candidates.join(firms, VENDOR, "left")
        .join(
            firms.toDF("same_as_vendor_id", "former_firm_id"),
            "same_as_vendor_id",
            "left",
        )
        .where(F.coalesce(F.col("firm_id") != F.col("former_firm_id"), F.lit(True)))
        .select(*candidates.columns)
    )
