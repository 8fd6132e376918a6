"""Toxicity scoring with a subsequence-kernel support vector machine.

The SVM assigns each word a margin, and a text's score is a logistic function of its top margins. Training uses
multiple-instance learning, so no blocklist is needed: each labelled sentence or longer text is a bag of words, where
a clean bag has only clean words and a toxic bag has at least one toxic word. Punctuation inside words and spaces
between single letters are removed first, and the kernel itself tolerates inserted letters. A word that is not clearly
clean is also scored concatenated with each neighbour, to detect toxic words that were split in two.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.batches import split_into_blocks, limit_arrow_batch_size
from ballotmill.functions.memory import release_freed_memory
from ballotmill.llm.blocks import (
    WordCache,
    Words,
    shift_mask,
    lowercase_with_alnum_mask,
    byte_mask,
)
from ballotmill.llm.sampling import sample_labelled_documents
from ballotmill.llm.subsequences import MAX_TERM_BYTES, KernelMachine, SubsequenceKernel
from ballotmill.llm.texts import WHITESPACE, text_or_empty

THRESHOLD = 0.7
N_TOP_WORDS = 3

_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
_CLEAN_MARGIN = -1.0
_CLEAR_INSULT_MARGIN = 0.75
_STEM_BYTES = (4, 5, 6, 7)
_SVM_COST = 10.0
_MINING_ROUNDS = 3

# L2 penalties on the pooling weights. Margins after the highest are penalised more, so they only contribute
# when the labels support it.
_RIDGE_PENALTIES = (0.1, *[10.0] * (N_TOP_WORDS - 1), 0.1, 0.1)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic regression weights that pool its margins into a text score."""

    machine: KernelMachine
    pooling: np.ndarray

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield batches of toxicity scores. Texts with no words score 0."""
        for features in _extract_text_features(self.machine, batches):
            yield pa.array(
                np.where(
                    features[:, -1] > 0, _sigmoid(features @ self.pooling), 0.0
                ).round(4)
            )

    def score(self, text: Column) -> Column:
        """Return the toxicity score of ``text`` as a column expression."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.scores(batches)

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 1 << 24,
    n_landmarks: int = 600,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of texts whose ``toxic`` label is 0 or 1, limited to ``max_rows`` and ``max_bytes``.

    Rows with a null id, text or label are ignored, and duplicate rows count once. If either class has no
    examples, the model scores every text near 0.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sample = sample_labelled_documents(docs, valid_labels, max_rows, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    del sample
    model = fit_toxicity_model(texts, is_toxic, n_landmarks)
    del texts
    release_freed_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), without a shuffle.

    Every word in a text is scored. Null or empty texts score 0; duplicate rows and null ids are scored normally.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_sentences(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, zero-based ``sentence_no``, ``sentence`` and ``score`` to locate toxic content in a text.

    Texts are split on newlines and on whitespace after any of ``.!?``. A null or empty text yields one empty sentence.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sentences = F.posexplode(F.split(text_or_empty(), _SENTENCE_BREAK)).alias(
        "sentence_no", "sentence"
    )
    return docs.select("doc_id", sentences).withColumn(
        "score", model.score(F.col("sentence"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score(text_or_empty()) < threshold)


def fit_toxicity_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    n_landmarks: int = 600,
    order: int = 3,
    decay: float = 0.7,
) -> ToxicityModel:
    """Fit the model to in-memory labelled texts, releasing memory between steps to limit peak usage."""
    release_freed_memory()
    vocabulary, bags = _build_bags_of_words(texts, is_toxic)
    rows = pa.array(bags, pa.int64())
    is_toxic = is_toxic[list(bags)]
    release_freed_memory()
    kernel = SubsequenceKernel.for_terms([b" ".join(vocabulary)], order, decay)
    toxic_counts, clean_counts = _infer_word_labels(
        vocabulary, list(bags.values()), is_toxic
    )
    if not toxic_counts or not clean_counts:
        return ToxicityModel(
            KernelMachine(kernel, [], np.zeros(0), _CLEAN_MARGIN),
            np.array([0] * N_TOP_WORDS + [-20.0, 0]),
        )
    del vocabulary, bags
    release_freed_memory()
    svm = _fit_kernel_machine(kernel, toxic_counts, clean_counts, n_landmarks)
    del toxic_counts, clean_counts
    release_freed_memory()
    features = np.vstack(list(_extract_text_features(svm, [texts.take(rows)])))
    return ToxicityModel(svm, _fit_logistic_regression(features, is_toxic))


def _split_words(texts: pa.Array) -> Words:
    """Split on whitespace into lowercase alphanumeric words, merging runs of three or more single letters."""
    data, offsets, is_alnum = lowercase_with_alnum_mask(texts)
    is_space = byte_mask(data, WHITESPACE.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    is_single = (
        is_alnum
        & (is_first | ~shift_mask(is_alnum))
        & (is_last | ~np.roll(is_alnum, -1))
    )
    continues_run = (
        is_single
        & ~is_first
        & shift_mask(is_space & ~is_first)
        & shift_mask(is_single, 2)
    )
    is_merged = continues_run & (
        shift_mask(continues_run, 2) | np.roll(continues_run, -2)
    )
    return Words.cut(data, offsets, is_alnum, shift_mask(is_space) & ~is_merged)


def _split_into_terms(word: bytes) -> list[bytes]:
    """Pad the word with a space on each side, splitting it into overlapping windows if it exceeds ``MAX_TERM_BYTES``."""
    padded = b" %b " % word
    if (overflow := len(padded) - MAX_TERM_BYTES) <= 0:
        return [padded]
    return [
        padded[start : start + MAX_TERM_BYTES]
        for start in [*range(0, overflow, MAX_TERM_BYTES // 4), overflow]
    ]


def _word_margins(
    score_terms: Callable[[list[bytes]], np.ndarray], words: list[bytes]
) -> np.ndarray:
    terms = []
    term_offsets = np.zeros(len(words), np.int64)
    for i, word in enumerate(words):
        term_offsets[i] = len(terms)
        terms += _split_into_terms(word)
    return np.maximum.reduceat(score_terms(terms), term_offsets)


def _extract_text_features(
    svm: KernelMachine, batches: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield feature matrices with one row per text: top word margins, an intercept and the scaled log word count."""
    score_terms = svm.scorer()
    get_margins = WordCache(
        lambda uncached_words: _word_margins(score_terms, uncached_words)
        .clip(_CLEAN_MARGIN, -_CLEAN_MARGIN)
        .tolist()
    )
    for texts in split_into_blocks(batches):
        words = _split_words(texts)
        margins = _margins_in_context(words, get_margins)
        top_margins = np.full((len(texts), N_TOP_WORDS), _CLEAN_MARGIN)
        for row, text_margins in zip(
            top_margins, np.split(margins, words.offsets[1:-1])
        ):
            row[: len(text_margins)] = np.sort(text_margins)[: -N_TOP_WORDS - 1 : -1]
        yield np.column_stack(
            [top_margins, np.ones(len(texts)), np.log1p(np.diff(words.offsets)) / 10]
        )


def _margins_in_context(words: Words, get_margins: WordCache) -> np.ndarray:
    """Return the margin of each word occurrence, accounting for toxic words that were split in two.

    If two adjacent words are clearly toxic when concatenated, the higher-scoring one gets at least the pair's margin.
    """
    margins = np.array(get_margins(words.distinct))[words.codes]
    is_candidate_pair = np.maximum(margins[:-1], margins[1:]) > _CLEAN_MARGIN
    pair_starts = np.setdiff1d(np.flatnonzero(is_candidate_pair), words.offsets - 1)
    pairs = zip(
        words.codes[pair_starts].tolist(), words.codes[pair_starts + 1].tolist()
    )
    pair_margins = np.array(
        get_margins(
            [words.distinct[first] + words.distinct[second] for first, second in pairs]
        )
    )
    max_indices = pair_starts + (margins[pair_starts + 1] > margins[pair_starts])
    np.maximum.at(
        margins,
        max_indices,
        np.where(pair_margins >= _CLEAR_INSULT_MARGIN, pair_margins, _CLEAN_MARGIN),
    )
    return margins


def _build_bags_of_words(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[list[bytes], dict[int, np.ndarray]]:
    """Return the vocabulary and a mapping from row index to the text's distinct word ids.

    Near-duplicates would make their rare words look predictive, so texts are deduplicated by MinHash and label.
    """
    word_to_id, bags, seen, row = {}, {}, set(), 0
    for words in map(_split_words, split_into_blocks([texts])):
        word_ids = np.array(
            [word_to_id.setdefault(word, len(word_to_id)) for word in words.distinct],
            np.int32,
        )[words.codes]
        shingles, offsets = words.shingle_hashes(5)
        for text_word_ids, text_shingles in zip(
            np.split(word_ids, words.offsets[1:-1]), np.split(shingles, offsets[1:-1])
        ):
            if (
                len(text_word_ids)
                and (dedup_key := (text_shingles.min(), is_toxic[row])) not in seen
            ):
                seen.add(dedup_key)
                bags[row] = np.unique(text_word_ids)
            row += 1
    return list(word_to_id), bags


def _infer_word_labels(
    vocabulary: list[bytes], bags: list[np.ndarray], is_toxic: np.ndarray
) -> tuple[Counter, Counter]:
    """Infer toxic and clean words from text labels, returning each word's document frequency within its class.

    A word's score is the highest log-likelihood ratio among the word and its stems. The top-scoring word of each
    toxic text is labelled toxic, as is any word that scores above chance level for the vocabulary size.
    """
    if is_toxic.all() or not is_toxic.any():
        return Counter(), Counter()
    n_toxic, n_clean = _label_counts(bags, is_toxic, len(vocabulary))
    scores = word_llr = _log_likelihood_ratio(n_toxic, n_clean, is_toxic.mean())
    for length in _STEM_BYTES:
        stem_ids = (
            pa.array([word[:length] for word in vocabulary])
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_counts = _label_counts(
            (stem_ids[bag] for bag in bags), is_toxic, len(vocabulary)
        )
        scores = np.where(
            word_llr > 0,
            np.maximum(
                scores, _log_likelihood_ratio(*stem_counts, is_toxic.mean())[stem_ids]
            ),
            word_llr,
        )

    is_toxic_word = scores > np.log(len(vocabulary))
    is_toxic_word[
        [bag[scores[bag].argmax()] for bag, toxic in zip(bags, is_toxic) if toxic]
    ] = True
    is_toxic_word &= word_llr > 0
    toxic_counts = Counter(
        {
            vocabulary[word_id]: n_toxic[word_id]
            for word_id in np.flatnonzero(is_toxic_word)
        }
    )
    clean_counts = Counter(
        {
            vocabulary[word_id]: int(n_clean[word_id])
            for word_id in np.flatnonzero(~is_toxic_word & (n_clean > 0))
        }
    )
    return toxic_counts, clean_counts


def _label_counts(
    bags: Iterable[np.ndarray], is_toxic: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the toxic and clean bags that contain each id. Duplicates within a bag count once."""
    n_toxic, n_clean = np.zeros((2, vocab_size), np.int64)
    for bag, toxic in zip(bags, is_toxic):
        (n_toxic if toxic else n_clean)[bag] += 1
    return n_toxic, n_clean


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float, odds_ratio: float = 100
) -> np.ndarray:
    """Return the log-likelihood ratio of a feature scaling the odds of toxicity by ``odds_ratio`` versus no effect."""
    log_normalizer = np.log(1 - base_rate + odds_ratio * base_rate)
    return n_toxic * (np.log(odds_ratio) - log_normalizer) - n_clean * log_normalizer


def _fit_kernel_machine(
    kernel: SubsequenceKernel,
    toxic_counts: Counter,
    clean_counts: Counter,
    n_landmarks: int,
) -> KernelMachine:
    """Train the SVM on toxic words and a small set of clean words, then retrain with hard negative mining.

    The landmarks are the most frequent toxic words and the clean words closest to the margin.
    """
    positives = [word for word, _ in toxic_counts.most_common(2 * n_landmarks)]
    candidates = [word for word, _ in clean_counts.most_common()]
    negatives = candidates[: n_landmarks // 2]
    candidates = candidates[n_landmarks // 2 :]
    for rounds_left in reversed(range(_MINING_ROUNDS + 1)):
        words = (
            positives[: n_landmarks // 2] + negatives + positives[n_landmarks // 2 :]
        )
        examples = [
            (term, toxic_counts[word] - clean_counts[word])
            for word in words
            for term in _split_into_terms(word)[:2]
        ]
        terms, signed_counts = map(list, zip(*examples))
        svm = KernelMachine.fit(
            kernel,
            terms,
            np.sign(signed_counts),
            _SVM_COST * np.log1p(np.abs(signed_counts)),
            n_landmarks,
        )
        if not rounds_left or not candidates:
            return svm
        score_terms = svm.scorer()
        candidates = _rank_by_toxicity(score_terms, candidates)[
            : max(len(candidates) // 3, n_landmarks)
        ]
        negatives = _rank_by_toxicity(score_terms, negatives + candidates[:n_landmarks])
        candidates = candidates[n_landmarks:]


def _rank_by_toxicity(
    score_terms: Callable[[list[bytes]], np.ndarray], words: list[bytes]
) -> list[bytes]:
    return [
        words[i] for i in np.argsort(-_word_margins(score_terms, words), kind="stable")
    ]


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps, which converge from any starting point."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag(_RIDGE_PENALTIES)
    while True:
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probabilities) - penalty @ weights
        )
        if (max_logit_change := np.abs(features @ step).max()) < 1e-6:
            return weights
        weights += step * np.log1p(max_logit_change) / max_logit_change


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
