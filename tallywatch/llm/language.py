"""Language identification by word frequencies, backing off to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary (OOV) word gets the mean score of its known n-grams, at the highest
order that has a match.

No training features are pruned. If the model is too large to broadcast, only the frequent features
are broadcast and the rest are looked up with a join, which gives the same scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.frames import digest, join_lookup, sanitize_text
from tallywatch.llm.tasks import (
    extend_hashes,
    list_array,
    broadcast_with_loader,
    sliced_udf,
    word_hashes,
)
from tallywatch.sources.scratch import Scratch, materialize

UNDETERMINED = "und"

_WORD_LEVEL = 0
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"
_PARTIAL_SCORE_SCHEMA = "struct<totals: array<double>, other_words: array<string>>"
# Unseen features get a tenth of this relative frequency, or of the rarest feature's if lower.
_RARE_SHARE = 1e-5
_ENTRY_DTYPE = np.dtype(
    [("level", "u1"), ("key", "<i8"), ("language", "<i4"), ("gain", "<f4")]
)


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, columns: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the selected columns by group, for each row of `matrix`."""
    return np.array(
        [np.bincount(group_ids, row[columns], num_groups) for row in matrix], float
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in lowercase, with the index of each word's source text."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(tokens.flatten(), r"\pL")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _feature_keys(words: Sequence[str], level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the words or their n-grams, with the word index of each hash."""
    if level == _WORD_LEVEL:
        return word_hashes(list(map(str.encode, words))).view(np.int64), np.arange(
            len(words)
        )
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_indices = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), int))
    end_word_indices = word_indices[level - 1 :]
    starts = np.flatnonzero(word_indices[: len(end_word_indices)] == end_word_indices)
    hashes = reduce(
        extend_hashes, (code_points[starts + offset] for offset in range(level))
    )
    return hashes.view(np.int64), word_indices[starts]


@dataclass(frozen=True)
class _Level:
    """Sparse score table for words or n-grams of one order, with an entry per feature and language.

    `keys` is sorted, and the entries for `keys[n]` begin at `starts[n]`. A gain is a feature's log
    frequency minus that of an unseen feature, so languages without the feature need no entry.
    """

    keys: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, languages: np.ndarray, gains: np.ndarray) -> "_Level":
        """Build a level from entries already sorted by key."""
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        starts = np.arange(len(is_first), dtype=np.min_scalar_type(-len(is_first)))[
            is_first
        ]
        language_dtype = np.min_scalar_type(languages.max(initial=0))
        return cls(
            keys[is_first[:-1]], starts, languages.astype(language_dtype), gains.copy()
        )

    def add_gains(
        self, keys: np.ndarray, word_indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add known features' gains to `scores` in place and return the match count per word."""
        positions = np.searchsorted(self.keys, keys)
        is_known = positions < len(self.keys)
        is_known[is_known] = self.keys[positions[is_known]] == keys[is_known]
        positions = positions[is_known]
        word_indices = word_indices[is_known]
        match_counts = np.bincount(word_indices, minlength=scores.shape[1])

        entry_counts = self.starts[positions + 1] - self.starts[positions]
        entry_indices = np.repeat(
            self.starts[positions + 1] - entry_counts.cumsum(), entry_counts
        )
        entry_indices += np.arange(len(entry_indices))
        word_indices = np.repeat(word_indices, entry_counts)
        flat_indices = np.ravel_multi_index(
            (self.languages[entry_indices], word_indices), scores.shape
        )
        np.add.at(
            scores.reshape(-1), flat_indices, self.gains[entry_indices].astype(float)
        )
        return match_counts


def _entry_keys(entries: pa.StructArray) -> pa.Array:
    """Hash each entry's `feature` according to its `level`."""
    levels = entries.field("level").to_numpy()
    keys = np.empty(len(entries), np.int64)
    features = entries.field("feature").to_numpy(zero_copy_only=False)
    for level in np.unique(levels):
        keys[levels == level] = _feature_keys(features[levels == level], level)[0]
    return pa.array(keys)


def _build_levels(
    entries: pa.Table, languages: Sequence[str], max_order: int
) -> list[_Level]:
    levels = []
    for level in range(max_order + 1):
        rows = entries.filter(pc.equal(entries["level"], level))
        keys, _ = _feature_keys(rows["feature"].to_numpy(), level)
        order = np.argsort(keys)
        language_indices = pc.index_in(
            rows["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        levels.append(
            _Level.of(
                keys[order], language_indices[order], rows["gain"].to_numpy()[order]
            )
        )
    return levels


def _serialize_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _ENTRY_DTYPE.names], _ENTRY_DTYPE
        )
        yield pa.record_batch({"records": [records.tobytes()]})


def _collect_levels(
    entries: DataFrame, languages: Sequence[str], max_order: int, scratch: Scratch
) -> list[_Level]:
    """Build the levels of a whole model, as a distributed version of `_build_levels`.

    Executors hash, sort and serialize the entries, so no text is collected to the driver.
    """
    key = sliced_udf(lambda: _entry_keys, "long")(F.struct("level", "feature"))
    language_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    hashed = scratch.materialize(
        entries.select(
            "level", key.alias("key"), language_index.alias("language"), "gain"
        )
    )
    buffer = bytearray()
    for row in (
        hashed.orderBy("level", "key")
        .mapInArrow(_serialize_entries, "records binary")
        .toLocalIterator()
    ):
        buffer += row.records
    records = np.frombuffer(buffer, _ENTRY_DTYPE)
    parts = np.split(
        records, [np.sum(records["level"] <= level) for level in range(max_order)]
    )
    return [_Level.of(part["key"], part["language"], part["gain"]) for part in parts]


@dataclass(frozen=True)
class LanguageModel:
    """A backoff model with words at level 0 and n-grams of space-padded words at level n.

    `stored` holds the remaining features when the model does not fit in memory. A text's totals
    vector contains its summed score for each language, followed by its word count.
    """

    languages: Sequence[str]
    levels: Sequence[_Level]
    stored: DataFrame | None = None

    def _word_scores(
        self, words: pa.Array, *fetched_levels: Sequence[_Level]
    ) -> np.ndarray:
        scores, unscored = np.zeros((len(self.languages), len(words))), np.arange(
            len(words)
        )
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        for level in (_WORD_LEVEL, *range(len(self.levels) - 1, 0, -1)):
            unscored_words = (words if level == _WORD_LEVEL else padded).take(unscored)
            keys, word_indices = _feature_keys(
                unscored_words.to_numpy(zero_copy_only=False), level
            )
            tables = (levels[level] for levels in (self.levels, *fetched_levels))
            match_counts = sum(
                table.add_gains(keys, unscored[word_indices], scores)
                for table in tables
            )
            scores /= np.maximum(match_counts, 1)
            unscored = unscored[match_counts[unscored] == 0]
        return scores

    def _text_totals(self, texts: pa.Array) -> np.ndarray:
        """Return one column of totals per text, scoring each distinct token only once."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words, token_indices = _tokenize(encoded.dictionary)

        word_totals = np.vstack(
            [self._word_scores(words), np.ones(len(words), np.float32)]
        )
        token_totals = _sum_by_group(
            token_indices, word_totals, np.arange(len(words)), len(encoded.dictionary)
        )
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        return _sum_by_group(
            text_indices, token_totals, encoded.indices.to_numpy(), len(texts)
        )

    def score_held_words(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `totals` from in-memory words, and its unscored `other_words`."""
        words, text_indices = _tokenize(texts)
        scores = np.zeros((len(self.languages), len(words)))
        keys, word_indices = _feature_keys(
            words.to_numpy(zero_copy_only=False), _WORD_LEVEL
        )
        is_unscored = (
            self.levels[_WORD_LEVEL].add_gains(keys, word_indices, scores) == 0
        )
        totals = _sum_by_group(
            text_indices,
            np.vstack([scores, np.ones(len(words))]),
            word_indices,
            len(texts),
        )
        offsets = np.searchsorted(
            text_indices[is_unscored], np.arange(len(texts) + 1)
        ).astype(np.int32)
        fields = [
            list_array(totals.T),
            pa.ListArray.from_arrays(offsets, words.filter(is_unscored)),
        ]
        return pa.StructArray.from_arrays(fields, ["totals", "other_words"])

    def score_other_words(self, rows: pa.StructArray) -> pa.ListArray:
        """Score each `word`, given the stored `entries` fetched for its features."""
        entries = pa.Table.from_struct_array(rows.field("entries").flatten())
        distinct_entries = entries.group_by(
            entries.column_names, use_threads=False
        ).aggregate([])
        fetched_levels = _build_levels(
            distinct_entries, self.languages, len(self.levels) - 1
        )
        return list_array(self._word_scores(rows.field("word"), fetched_levels).T)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        totals = (
            self._text_totals(texts) if self.languages else np.zeros((1, len(texts)))
        )
        return self._choose(totals)

    def predict_from_totals(self, totals: pa.ListArray) -> pa.StructArray:
        return self._choose(totals.flatten().to_numpy().reshape(len(totals), -1).T)

    def _choose(self, totals: np.ndarray) -> pa.StructArray:
        scores, word_counts = totals[:-1], totals[-1]
        labels = np.full(len(word_counts), UNDETERMINED, object)
        confidence = np.zeros(len(word_counts))
        if self.languages:
            has_words = word_counts > 0
            # Words in the same text are highly correlated, so scale down their summed scores.
            logits = scores[:, has_words] / np.sqrt(word_counts[has_words])
            labels[has_words] = np.array(self.languages, object)[logits.argmax(axis=0)]
            confidence[has_words] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        fields = [pa.array(labels, pa.string()), pa.array(confidence)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _count_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count the longest n-gram at each position, and derive the shorter ones from the totals."""
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    longest_ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{1,{max_order}}}))."), 1
    )
    return (
        word_counts.select("lang", "count", F.explode(longest_ngrams).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.length("gram"))))
        .groupBy("lang", "level", F.left("gram", "level").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .where(F.col("feature") != " ")
    )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_order: int = 5,
    min_share: float = 1e-5,
    max_cells: int = 10_000_000,
) -> LanguageModel:
    """Train on word and n-gram counts from all rows with a non-null `lang`, including duplicates.

    No features are pruned. Up to `max_cells` scores, at about 17 bytes each, are held in memory. A
    larger model holds only features with a relative frequency of at least `min_share` among some
    language's words or n-grams of that order, and writes the rest to shared storage. Neither
    setting affects the scores. Raises ValueError if the frequent features alone exceed `max_cells`.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0))
    with Scratch(docs.sparkSession) as scratch:
        word_counts = scratch.materialize(
            labelled.where(F.col("lang").isNotNull())
            .select("lang", word.alias("feature"))
            .groupBy("lang", "feature")
            .count()
        )
        feature_counts = (
            word_counts.withColumn("level", F.lit(_WORD_LEVEL))
            .unionByName(scratch.materialize(_count_ngrams(word_counts, max_order)))
            .withColumn("table", F.xxhash64("lang", "level"))
        )
        totals = feature_counts.groupBy("table").agg(F.sum("count").alias("total"))
        frequencies = scratch.materialize(
            join_lookup(feature_counts, totals, "table", scratch).select(
                "lang",
                "level",
                "feature",
                (F.col("count") / F.col("total")).alias("share"),
            )
        )
        num_entries, lowest_frequency, languages = frequencies.agg(
            F.count("*"), F.min("share"), F.sort_array(F.collect_set("lang"))
        ).first()
        gain = F.log("share") - log(min(lowest_frequency or 1, _RARE_SHARE) / 10)
        entries = frequencies.select(
            "lang", "level", "feature", gain.cast("float").alias("gain")
        )
        if num_entries <= max_cells:
            return LanguageModel(
                languages, _collect_levels(entries, languages, max_order, scratch)
            )

        frequent = frequencies.where(F.col("share") >= min_share).select(
            "level", "feature"
        )
        frequent_entries, num_entries = scratch.materialize_counted(
            entries.join(frequent, frequent.columns, "semi")
        )
        if num_entries > max_cells:
            raise ValueError(
                f"The model would hold {num_entries:,} scores; raise min_share or max_cells"
            )
        rare_entries = materialize(entries.join(frequent, frequent.columns, "anti"))
        levels = _collect_levels(frequent_entries, languages, max_order, scratch)
        return LanguageModel(languages, levels, rare_entries)


def _fetch_entries(
    words: DataFrame, model: LanguageModel, scratch: Scratch
) -> DataFrame:
    """Look up the stored `entries` for each `word`, falling back to those of all its n-grams."""
    features = scratch.materialize(
        model.stored.groupBy(F.concat_ws(":", "level", "feature").alias("name")).agg(
            F.collect_list(F.struct(*model.stored.columns)).alias("entries")
        )
    )
    word_entries = words.withColumn("name", F.concat(F.lit(f"{_WORD_LEVEL}:"), "word"))
    word_entries = scratch.materialize(
        word_entries.join(features, "name", "left").drop("name")
    )
    padded = F.format_string(" %s ", "word")
    pattern = F.format_string("(?=(.{%d})).", "level")
    ngrams = F.array_distinct(F.regexp_extract_all(padded, pattern, 1))
    # Key by digest to avoid copying a very long word into each of its n-gram rows.
    oov_words = word_entries.where(F.isnull("entries")).select(
        "word", digest("word").alias("id")
    )
    ngram_keys = (
        oov_words.withColumn(
            "level", F.explode(F.lit(list(range(1, len(model.levels)))))
        )
        .select("id", "level", F.explode(ngrams).alias("feature"))
        .select("id", F.concat_ws(":", "level", "feature").alias("name"))
    )
    ngram_entries = (
        join_lookup(
            scratch.materialize(ngram_keys),
            features,
            "name",
            scratch,
            width=F.size("entries"),
        )
        .groupBy("id")
        .agg(F.flatten(F.collect_list("entries")).alias("entries"))
    )
    return word_entries.dropna(subset="entries").unionByName(
        oov_words.join(ngram_entries, "id", "left").drop("id")
    )


def _predict_by_join(
    texts: DataFrame, model: LanguageModel, max_bytes: int
) -> DataFrame:
    """Return one prediction per distinct `key` in `texts`, in the `found` column."""
    load_model = broadcast_with_loader(texts.sparkSession, replace(model, stored=None))
    num_totals = len(model.languages) + 1
    score_in_memory_udf = sliced_udf(
        lambda: load_model().score_held_words, _PARTIAL_SCORE_SCHEMA, max_bytes
    )
    score_remaining_udf = sliced_udf(
        lambda: load_model().score_other_words, "array<double>", max_bytes
    )
    predict_udf = sliced_udf(
        lambda: load_model().predict_from_totals, _PREDICTION_SCHEMA
    )
    with Scratch(texts.sparkSession) as scratch:
        partial_scores = scratch.materialize(
            texts.select("key", score_in_memory_udf("text").alias("scored"))
            .select("key", "scored.*")
            .dropDuplicates(["key"])
        )
        unscored_words = partial_scores.select(
            "key", F.explode("other_words").alias("word")
        )
        word_scores = _fetch_entries(
            unscored_words.select("word").distinct(), model, scratch
        ).select(
            "word", score_remaining_udf(F.struct("word", "entries")).alias("totals")
        )
        summed_totals = F.array(*(F.sum(F.get("totals", i)) for i in range(num_totals)))
        return materialize(
            join_lookup(
                unscored_words, word_scores, "word", scratch, "left", F.size("totals")
            )
            .select("key", "totals")
            .unionByName(partial_scores.select("key", "totals"))
            .groupBy("key")
            .agg(summed_totals.alias("totals"))
            .select("key", predict_udf("totals").alias("found"))
        )


def _with_prediction(
    docs: DataFrame, model: LanguageModel, text: str, output_col: str
) -> DataFrame:
    # Tokenizing a slice takes many times its size in memory, and scores grow with language count.
    max_bytes = (32 << 20) // max(len(model.languages), 32)
    if model.stored is None:
        load_model = broadcast_with_loader(docs.sparkSession, model)
        predict_udf = sliced_udf(
            lambda: load_model().predict, _PREDICTION_SCHEMA, max_bytes
        )
        return docs.withColumn(output_col, predict_udf(sanitize_text(text)))
    key = digest(sanitize_text(text)).alias("key")
    predictions = _predict_by_join(
        docs.select(key, sanitize_text(text).alias("text")), model, max_bytes
    )
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    joined = join_lookup(keyed_docs, predictions, "key", Scratch(docs.sparkSession))
    return joined.select(
        F.col("row").withField(output_col, F.col("found")).alias("row")
    ).select("row.*")


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score` among the model's languages.

    Prediction uses the full text and no other column. There is no shuffle unless the model has
    `stored` features. Text that is null or has no letters gets `und` with score 0, as does all text
    if the model has no languages. Ties are broken by language name, so text in an unknown script
    gets the first language, with the lowest possible score.
    """
    predicted = _with_prediction(docs, model, text, "score")
    return predicted.withColumns(
        {name: F.col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a score above `min_score`."""
    wrapped_docs = docs.select(F.struct("*").alias("row"), F.col(text).alias("found"))
    scored = _with_prediction(wrapped_docs, model, "found", "found")
    return scored.where(F.col("found.score") > min_score).select("row.*")
