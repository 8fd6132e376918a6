"""Language identification with a byte-level bidirectional recurrent network.

Each full text is split into windows of ``WINDOW_BYTES``, which are processed in batches. The network classifies
every byte using its left and right context, and the per-byte probabilities are mean-pooled over the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.batches import split_into_blocks, limit_arrow_batch_size
from ballotmill.llm.blocks import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from ballotmill.llm.recurrent import PADDING, ByteNetwork, train
from ballotmill.llm.sampling import sample_labelled_documents
from ballotmill.llm.texts import text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_PASS = 512
_WINDOWS_PER_STEP = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels."""

    languages: list[str]
    network: ByteNetwork

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return the mean-pooled language probabilities for each text, or zeros for an empty text."""
        data, offsets = flatten_bytes(texts)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, mask, probs in self._passes(data, offsets):
            np.add.at(prob_sums, text_indices, (probs * mask[:, None]).sum(axis=0).T)
        return prob_sums / np.maximum(np.diff(offsets), 1)[:, None]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        data, offsets = flatten_bytes(texts)
        labels = [
            probs.argmax(axis=1).T[mask.T]
            for _, mask, probs in self._passes(data, offsets)
        ]
        labels = np.concatenate([np.zeros(0, int), *labels])
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        span_offsets = np.searchsorted(boundaries, offsets)
        span_languages = pa.array(self.languages).take(labels[boundaries[:-1]])
        fields = [
            boundaries[:-1] - offsets[parent_indices(span_offsets)],
            np.diff(boundaries),
            span_languages,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["first_byte", "n_bytes", "lang"]),
            span_offsets,
        )

    def _passes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, non-padding mask and class probabilities for each batch of windows."""
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
        text_indices = parent_indices(window_offsets)
        starts = offsets[text_indices] + WINDOW_BYTES * local_indices(window_offsets)
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            windows, mask = _extract_windows(
                data, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
            )
            yield text_indices[batch_slice], mask, self.network.probabilities(windows)


def train_language_model(
    docs_df: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 1 << 24,
    n_hidden: int = 16,
    n_steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, sampling at most ``max_rows`` rows and ``max_bytes`` of text.

    Rows with a null ID, language or text are ignored. If no rows remain, the model's only class is ``und``.
    """
    labelled_df = docs_df.select("doc_id", "text", F.col("lang").alias("label")).filter(
        F.col("label").isNotNull()
    )
    sample = sample_labelled_documents(
        labelled_df, labelled_df, max_rows, max_bytes, seed
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        list(languages) or [UNDETERMINED],
        ByteNetwork.untrained(len(languages) or 1, n_hidden, rng),
    )
    if len(languages) > 1:
        data, offsets = flatten_bytes(sample["text"].combine_chunks())
        train(
            model.network,
            [
                _sample_training_batch(data, offsets, labels, rng)
                for _ in range(n_steps)
            ],
        )
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its pooled probability ``score``, without a shuffle.

    Texts that are null or contain no letters get ``und`` with a score of 0. Ties are broken alphabetically.
    Duplicate rows and null IDs get no special handling.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array([UNDETERMINED, *model.languages])
        for texts in split_into_blocks(batches):
            probs = np.pad(model.pooled(texts), [(0, 0), (1, 0)])
            fields = [
                languages.take(probs.argmax(axis=1)),
                probs.max(axis=1).clip(0, 1).round(4),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs_df.select(
        "doc_id", predict_language(text_with_letters).alias("found")
    ).select("doc_id", "found.*")


def detect_language_spans(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``first_byte``, ``n_bytes`` and ``lang`` per language span. Empty texts produce no rows."""
    limit_arrow_batch_size(docs_df.sparkSession)

    @F.arrow_udf("array<struct<first_byte: bigint, n_bytes: bigint, lang: string>>")
    def predict_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.spans, split_into_blocks(batches))

    return docs_df.select("doc_id", F.inline(predict_spans(text_or_empty())))


def _sample_training_batch(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows with equal probability per language, truncating some to simulate short texts."""
    sample_weights = 1 / np.bincount(labels)[labels]
    rows = rng.choice(
        len(labels), _WINDOWS_PER_STEP, p=sample_weights / sample_weights.sum()
    )
    lengths = rng.integers(8, 3 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES)
    starts = rng.integers(
        offsets[rows],
        np.maximum(offsets[rows], offsets[rows + 1] - lengths),
        endpoint=True,
    )
    return (
        _extract_windows(data, starts, np.minimum(starts + lengths, offsets[rows + 1]))[
            0
        ],
        labels[rows],
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return (
        np.where(positions < ends, data.take(positions, mode="clip"), PADDING),
        positions < ends,
    )
