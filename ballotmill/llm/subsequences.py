"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine that uses it.

String similarity is based on shared subsequences of ``order`` symbols, with each occurrence multiplied by
``decay`` for every skipped symbol. An inserted character therefore weakens a match without eliminating it.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MAX_TERM_BYTES = 16
N_SYMBOLS = 48

_CELLS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel, normalised to 1 for identical terms. A term is a byte string of at most ``MAX_TERM_BYTES``."""

    symbol_of_byte: np.ndarray
    order: int
    decay: float

    @classmethod
    def for_terms(
        cls, terms: Sequence[bytes], order: int, decay: float
    ) -> "SubsequenceKernel":
        """Build a kernel with one symbol per frequent byte in ``terms``. Rarer bytes share the last eight symbols."""
        counts = np.bincount(np.frombuffer(b"".join(terms), np.uint8), minlength=256)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        return cls(np.minimum(ranks, N_SYMBOLS - 8 + ranks % 8), order, decay)

    def gram(
        self, left_terms: Sequence[bytes], right_terms: Sequence[bytes]
    ) -> np.ndarray:
        """Compute the Gram matrix between ``left_terms`` and ``right_terms``."""
        matrix = np.zeros((len(left_terms), len(right_terms)), np.float32)
        for rows, left in self._by_length(left_terms):
            for columns, right in self._by_length(right_terms):
                for chunk in _chunk_slices(len(rows), len(left) * right.size):
                    is_equal = left[:, None, chunk, None] == right[:, None]
                    matrix[rows[chunk, None], columns] = self._shared(is_equal).reshape(
                        -1, len(columns)
                    )
        return matrix / self._norms(left_terms)[:, None] / self._norms(right_terms)

    def weight_table(
        self, terms: Sequence[bytes], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute a weight per possible subsequence by summing the terms' feature vectors scaled by ``coefficients``."""
        table = np.zeros(N_SYMBOLS**self.order, np.float32)
        scaled_coefficients = coefficients / self._norms(terms)
        for rows, subsequence_ids, weights in self._expanded(terms):
            np.add.at(
                table,
                subsequence_ids.ravel(),
                np.outer(weights, scaled_coefficients[rows]).astype(np.float32).ravel(),
            )
        return table

    def project(self, terms: Sequence[bytes], table: np.ndarray) -> np.ndarray:
        """Project each term onto a ``weight_table``. The cost is independent of the number of terms in the table."""
        projections = np.zeros(len(terms))
        for rows, subsequence_ids, weights in self._expanded(terms):
            projections[rows] = weights @ table.take(subsequence_ids)
        return projections / self._norms(terms)

    def _norms(self, terms: Sequence[bytes]) -> np.ndarray:
        squared_norms = np.ones(len(terms))
        for rows, symbols in self._by_length(terms):
            for chunk in _chunk_slices(len(rows), len(symbols) ** 2):
                squared_norms[rows[chunk]] = self._shared(
                    symbols[:, None, chunk] == symbols[:, chunk]
                )
        return np.sqrt(squared_norms)

    def _shared(self, is_equal: np.ndarray) -> np.ndarray:
        """Compute the raw kernel by dynamic programming over a (left position, right position, pair) match mask."""
        n_left, n_right = is_equal.shape[:2]
        gaps = np.subtract.outer(*[np.arange(MAX_TERM_BYTES, dtype=np.float32)] * 2) - 1
        gap_weights = np.tril(self.decay ** np.abs(gaps), -1)
        dp = matches = is_equal.reshape(n_left, n_right, -1).astype(np.float32)
        for _ in range(self.order - 1):
            dp = (gap_weights[:n_left, :n_left] @ dp.reshape(n_left, -1)).reshape(
                matches.shape
            )
            dp = gap_weights[:n_right, :n_right] @ dp
            dp *= matches
        return dp.sum(axis=(0, 1))

    def _expanded(self, terms: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequence ids and subsequence weights for each chunk of terms."""
        for rows, symbols in self._by_length(terms):
            first_pos = last_pos = np.arange(len(symbols))
            extensions = []
            for _ in range(self.order - 1):
                prefix_indices, last_pos = np.nonzero(
                    last_pos[:, None] < np.arange(len(symbols))
                )
                first_pos = first_pos[prefix_indices]
                extensions.append((prefix_indices, last_pos))
            weights = (self.decay ** (last_pos - first_pos + 1 - self.order)).astype(
                np.float32
            )
            for chunk in _chunk_slices(len(rows), len(weights)):
                subsequence_ids = chunk_symbols = symbols[:, chunk].astype(np.intp)
                for prefix_indices, last_pos in extensions:
                    subsequence_ids = (subsequence_ids * N_SYMBOLS)[prefix_indices]
                    subsequence_ids += chunk_symbols[last_pos]
                yield rows[chunk], subsequence_ids, weights

    def _by_length(
        self, terms: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and a (position, term) symbol matrix per term length, skipping lengths below ``order``."""
        lengths = np.fromiter(map(len, terms), int, len(terms))
        symbols = self.symbol_of_byte.astype(np.uint8)[
            np.frombuffer(b"".join(terms), np.uint8)
        ]
        starts = np.cumsum(lengths) - lengths
        for length in range(self.order, MAX_TERM_BYTES + 1):
            if len(rows := np.flatnonzero(lengths == length)):
                yield rows, symbols[starts[rows] + np.arange(length)[:, None]]


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose decision function is a weighted sum of kernel values against the landmarks, plus a bias."""

    kernel: SubsequenceKernel
    landmarks: list[bytes]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        terms: list[bytes],
        labels: np.ndarray,
        costs: np.ndarray,
        n_landmarks: int,
    ) -> "KernelMachine":
        """Fit an SVM on Nystroem features, using the first ``n_landmarks`` terms as landmarks. Labels are +1 or -1."""
        gram = kernel.gram(terms, terms[:n_landmarks])
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:n_landmarks])
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        weights = _fit_linear_svm(
            np.column_stack([gram @ whitening, np.ones(len(terms))]), labels, costs
        )
        return cls(kernel, terms[:n_landmarks], whitening @ weights[:-1], weights[-1])

    def scorer(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function that computes the margin of each term."""
        table = self.kernel.weight_table(self.landmarks, self.coefficients)
        return lambda terms: self.kernel.project(terms, table) + self.bias


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM to +1/-1 labels using Newton's method in the primal (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_active = labels * (features @ weights) < 1
        weighted = features[is_active].T * costs[is_active]
        newton_point = np.linalg.solve(
            weighted @ features[is_active] + np.eye(len(weights)),
            weighted @ labels[is_active],
        )
        next_weights = min(
            (
                weights + (newton_point - weights) / 2**halvings
                for halvings in range(10)
            ),
            key=objective,
        )
        if objective(next_weights) >= (1 - 1e-5) * objective(weights):
            return weights
        weights = next_weights


def _chunk_slices(n_items: int, cells_per_item: int) -> Iterator[slice]:
    chunk_size = max(_CELLS_PER_CHUNK // cells_per_item, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_items, chunk_size))
