"""Language-agnostic training of a toxicity model from labelled documents."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cardsignal.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    splitmix64,
    bounds_to_segment_ids,
    rebatch_by_bytes,
    find_run_bounds,
)
from cardsignal.llm.corpus import drop_null_ids
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD
from cardsignal.llm.toxicity import (
    ToxicityModel,
    extract_features,
    find_term_matches,
    logistic,
    normalize_and_tokenize,
    sanitize_text,
)
from cardsignal.llm.words import (
    PUNCTUATION_TRANSLATION,
    chain_hashes,
    fingerprints,
    hash_shingles,
    tokenize,
)

STEM_LENGTHS = range(3, 9)
# Use smaller batches for counting, because each word expands into all of its stems.
COUNT_BATCH_BYTES = 1 << 20

# Thresholds that a word or stem must meet on the training examples to enter the lexicon.
MIN_TOXIC_TEXTS = 2
MIN_TOXIC_OCCURRENCES = 5
MIN_PRECISION = 0.75
MIN_GAIN = 3.0

# Near-duplicate detection: shingle size, Jaccard threshold, and MinHashes used to find candidates.
SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.75
NUM_MINHASHES = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    base_model: ToxicityModel = ToxicityModel(),
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Extend ``base_model`` by training on the documents whose ``labels.toxic`` is 0 or 1.

    At most ``max_examples`` labels are sampled by id hash. Words and stems that predict toxic
    examples are added to the lexicon, fuzzy matches found mostly in clean examples are marked
    harmless, and a logistic regression then calibrates the abuse features into a probability.

    Exact duplicates and most near-duplicates count once, so that their unrelated words are not
    learned as insults; texts that only share a passage all count. Null labels are ignored and an id
    with conflicting labels is toxic. Null texts are treated as empty, long texts are not truncated,
    and other columns are ignored. With no examples, the model is unchanged. The model is serialized
    with every task, so more than ``max_terms`` candidate terms or harmless words raise an error.
    """
    sampled_labels = (
        drop_null_ids(labels)
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text(col("text")).alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select("toxic", "text")
    with IntermediateStore() as store:
        keyed = labelled.withColumn("example", xxhash64("toxic", "text"))
        examples = _drop_near_duplicates(
            store, store.table(keyed.dropDuplicates(["example"]))
        )
        terms = {*base_model.terms, *_learn_terms(examples, max_terms)}
        model = replace(base_model, terms=tuple(sorted(terms)))
        harmless = {
            *base_model.harmless,
            *_find_fuzzy_false_positives(examples, model, max_terms),
        }
        model = replace(model, harmless=tuple(sorted(harmless)))
        return replace(model, weights=_calibrate(examples, model, max_examples))


def _drop_near_duplicates(store: IntermediateStore, examples: DataFrame) -> DataFrame:
    """Drop verified near-duplicates of the lowest-id example in each MinHash bucket."""
    minhashes = store.table(
        examples.mapInArrow(_compute_minhashes, "example bigint, least bigint")
    )
    representatives = minhashes.groupBy("least").agg(F.min("example").alias("first"))
    pairs = (
        minhashes.join(representatives, "least")
        .filter("example <> first")
        .select("example", "first")
    )
    originals = examples.selectExpr("example AS first", "text AS original")
    candidates = (
        store.table(pairs.distinct()).join(examples, "example").join(originals, "first")
    )
    duplicates = store.table(
        candidates.mapInArrow(_find_near_duplicates, "example bigint")
    )
    return examples.join(duplicates, "example", "left_anti")


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize(texts, PUNCTUATION_TRANSLATION)
    return hash_shingles(
        fingerprints(tokens.vocabulary)[tokens.codes], tokens.bounds, SHINGLE_WORDS
    )


def _compute_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's MinHashes, salted by label to keep toxic and clean examples separate."""
    for batch in rebatch_by_bytes(batches, batch_bytes=COUNT_BATCH_BYTES):
        hashes, counts = _hash_shingles(batch["text"])
        hashes += np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), counts)
        nonempty_ids = batch["example"].filter(counts > 0)
        offsets = sizes_to_bounds(counts[counts > 0])[:-1]
        for _permutation in range(NUM_MINHASHES):
            hashes = splitmix64(hashes)
            minhashes = np.minimum.reduceat(hashes.view(np.int64), offsets)
            yield pa.record_batch({"example": nonempty_ids, "least": minhashes})


def _find_near_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the examples whose exact Jaccard similarity to ``original`` meets the threshold."""

    def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = _hash_shingles(texts)
        rows = np.repeat(np.arange(len(texts)), counts)
        keys, first_indices = np.unique(
            chain_hashes(rows.astype(np.uint64), hashes), return_index=True
        )
        return keys, rows[first_indices]

    for batch in batches:
        (keys, rows), (original_keys, original_rows) = distinct_shingles(
            batch["text"]
        ), distinct_shingles(batch["original"])
        intersection = np.bincount(
            rows[np.isin(keys, original_keys, assume_unique=True)], minlength=len(batch)
        )
        union = (
            np.bincount(np.append(rows, original_rows), minlength=len(batch))
            - intersection
        )
        yield batch.select(["example"]).filter(
            intersection >= NEAR_DUPLICATE_THRESHOLD * union
        )


def _collect_all_words(words: DataFrame, max_terms: int) -> list[Row]:
    rows = words.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the labels teach over {max_terms} words; raise max_terms")
    return rows


def _count_terms_per_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of words and stems, and sparse (text id, term id, count) arrays."""
    _, tokens = normalize_and_tokenize(texts)
    lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
    forms = [pc.if_else(lengths <= MAX_TERM_LENGTH, tokens.vocabulary, None)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(tokens.vocabulary, length, 1 << 31, STEM_WILDCARD)
        forms.append(pc.if_else(lengths > length, stems, None))
    encoded = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), len(lengths))[:, tokens.codes]
    )
    pair_keys = (bounds_to_segment_ids(tokens.bounds) << 32 | term_ids)[term_ids >= 0]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return encoded.dictionary, pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, batch_bytes=COUNT_BATCH_BYTES):
        terms, text_ids, term_ids, counts = _count_terms_per_text(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        weights = {
            "texts": is_toxic,
            "uses": counts * is_toxic,
            "toxic": _sublinear_tf(counts) * is_toxic,
            "clean": _sublinear_tf(counts) * ~is_toxic,
        }
        totals = {
            name: np.bincount(term_ids, weight, len(terms))
            for name, weight in weights.items()
        }
        yield pa.record_batch(
            {"term": terms} | {n: c.astype(np.int64) for n, c in totals.items()}
        )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency: 1 for a single occurrence, plus 1 per doubling."""
    return np.floor(np.log2(2 * counts))


def _learn_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Greedily select terms by their coverage of toxic examples, penalizing clean matches.

    An example is down-weighted for each selected term that already covers it, which excludes words
    that only co-occur with insults. Ties prefer words over stems, then longer stems.
    """
    schema = "term string, texts bigint, uses bigint, toxic bigint, clean bigint"
    candidate_stats = (
        examples.mapInArrow(_term_counts, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "uses", "toxic", "clean")))
        .filter(f"texts >= {MIN_TOXIC_TEXTS} AND uses >= {MIN_TOXIC_OCCURRENCES}")
        .filter(f"toxic >= {MIN_PRECISION} * (toxic + clean)")
    )
    if not (rows := sorted(_collect_all_words(candidate_stats, max_terms))):
        return []
    rows.sort(
        key=lambda row: (-row.toxic, row.term.endswith(STEM_WILDCARD), -len(row.term))
    )
    candidates = [row.term for row in rows]
    penalty = np.array([row.clean for row in rows], float)
    text_ids, term_ids, counts = _count_candidate_terms(
        examples.filter("toxic"), candidates
    )

    selected = []
    coverage = np.zeros(text_ids.max() + 1)
    while True:
        gains = (
            np.bincount(
                term_ids, _sublinear_tf(counts) / (1 + coverage[text_ids]), len(rows)
            )
            - penalty
        )
        best = int(np.argmax(gains.round(6)))
        if gains[best] < MIN_GAIN:
            break
        selected.append(candidates[best])
        coverage[text_ids[term_ids == best]] += 1
        if selected[-1].endswith(STEM_WILDCARD):
            penalty[[other.startswith(selected[-1][:-1]) for other in candidates]] = (
                np.inf
            )
        # Exclude shorter stems of the selected term, which would double-count its occurrences.
        stems = {
            selected[-1].removesuffix(STEM_WILDCARD)[:n] + STEM_WILDCARD
            for n in STEM_LENGTHS
        }
        penalty[[other in stems or other == selected[-1] for other in candidates]] = (
            np.inf
        )

    # Stems are not fuzzy-matched, so also include the words they cover to catch misspellings.
    stems = tuple(term[:-1] for term in selected if term.endswith(STEM_WILDCARD))
    return selected + [
        c for c in candidates if c.startswith(stems) and not c.endswith(STEM_WILDCARD)
    ]


def _count_candidate_terms(
    examples: DataFrame, candidates: list[str]
) -> tuple[np.ndarray, ...]:
    """Return (example index, candidate index, count) arrays for the candidates in each example."""

    def count_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes=COUNT_BATCH_BYTES):
            terms, text_ids, term_ids, counts = _count_terms_per_text(batch["text"])
            term_ids = (
                pc.index_in(terms, pa.array(candidates))
                .fill_null(-1)
                .to_numpy()[term_ids]
            )
            matched = np.flatnonzero(term_ids >= 0)
            matched = matched[np.lexsort((term_ids[matched], text_ids[matched]))]
            bounds = find_run_bounds(text_ids[matched])
            list_arrays = [
                to_list_array(column[matched], bounds) for column in (term_ids, counts)
            ]
            yield pa.record_batch(list_arrays, names=["terms", "uses"])

    matches = examples.mapInArrow(
        count_candidates, "terms array<int>, uses array<bigint>"
    ).toArrow()
    term_ids, counts = (
        pc.list_flatten(column).to_numpy() for column in matches.columns
    )
    return (
        pc.list_parent_indices(matches["terms"].combine_chunks()).to_numpy(),
        term_ids,
        counts,
    )


def _find_fuzzy_false_positives(
    examples: DataFrame, model: ToxicityModel, max_terms: int
) -> list[str]:
    """Return the words that fuzzy-match a term but occur mostly in clean examples."""

    def find_fuzzy_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            matches = find_term_matches(*normalize_and_tokenize(batch["text"]), model)
            is_toxic = batch["toxic"].take(matches.text)
            labelled_matches = pa.record_batch(
                {"word": matches.spelling, "toxic": is_toxic}
            )
            yield labelled_matches.filter(matches.edits > 0)

    false_positives = (
        examples.mapInArrow(find_fuzzy_matches, "word string, toxic boolean")
        .groupBy("word")
        .agg(expr("count_if(NOT toxic) - count_if(toxic) AS lead"))
        .filter("lead > 0")
    )
    return [row.word for row in _collect_all_words(false_positives, max_terms)]


def _calibrate(
    examples: DataFrame, model: ToxicityModel, max_examples: int
) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, with a unit Gaussian prior at the old weights."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = extract_features(batch["text"], model).tolist()
            yield batch.select(["example", "toxic"]).append_column(
                "features", pa.array(features)
            )

    schema = "example bigint, toxic boolean, features array<double>"
    featurized = examples.mapInArrow(featurize, schema)
    rows = featurized.orderBy("example").limit(max_examples).toArrow()
    prior = np.array(model.weights)
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(prior))
    is_toxic = rows["toxic"].to_numpy()
    weights = prior
    for _ in range(100):
        probs = logistic(features @ weights)
        gradient = features.T @ (probs - is_toxic) + weights - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())
