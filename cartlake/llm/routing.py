"""Learn to route vectors to partitions from the k-nearest-neighbour graph of a sample.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020): compute a balanced graph partition with few cut edges, then train a classifier to
extend it to the whole vector space. No step materializes a dense node-by-partition matrix.
"""

from dataclasses import dataclass

import numpy as np

from cartlake.llm.arrays import positions_in_runs, find_run_starts

SMOOTHING_STEPS = 30
SWAP_STEPS = 20
MIN_TRAINING_STEPS = 400
MIN_EPOCHS = 20
TRAINING_BATCH_SIZE = 512
LEARNING_RATE = 0.05


@dataclass
class Router:
    """A softmax classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits with one row per vector and one column per partition."""
        return _normalize_vectors(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition IDs for each vector in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def partition_graph(neighbours: np.ndarray, halvings: int, seed: int) -> np.ndarray:
    """Assign each node to one of ``2 ** halvings`` partitions whose sizes differ by at most one.

    ``neighbours`` has one row of neighbour indices per node. Partitions are recursively bisected at
    the median of an approximate Fiedler vector, then refined by swapping nodes to reduce cut edges.
    """
    rng = np.random.default_rng(seed)
    n_nodes, degree = neighbours.shape
    node_ids = np.repeat(np.arange(n_nodes), degree)
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(halvings):
        is_internal = partition_ids[src] == partition_ids[dst]
        partition_ids = _bisect_partitions(
            partition_ids, src[is_internal], dst[is_internal], rng
        )
    for _ in range(SWAP_STEPS):
        partition_ids = _refine_by_swapping(partition_ids, 2**halvings, src, dst, rng)
    return partition_ids


def fit_router(
    vectors: np.ndarray, neighbours: np.ndarray, partition_ids: np.ndarray, seed: int
) -> Router:
    """Train a router to predict the partition distribution of each vector and its neighbours."""
    rng = np.random.default_rng(seed)
    n_partitions = partition_ids.max() + 1
    labels = np.column_stack([partition_ids, partition_ids[neighbours]])
    n_steps = max(
        MIN_TRAINING_STEPS, MIN_EPOCHS * len(partition_ids) // TRAINING_BATCH_SIZE
    )

    unit_vectors = _normalize_vectors(vectors)
    mean = unit_vectors.mean(axis=0)
    std = max((unit_vectors - mean).std(), 1e-6)
    inputs = np.column_stack([(unit_vectors - mean) / std, np.ones(len(partition_ids))])
    weights, first_moment, second_moment = np.zeros((3, inputs.shape[1], n_partitions))
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(partition_ids), size=TRAINING_BATCH_SIZE)
        logits = inputs[batch_indices] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(len(batch_indices))[:, None], labels[batch_indices]),
            1 / labels.shape[1],
        )
        gradient = inputs[batch_indices].T @ errors
        # Adam update, with the learning rate decaying linearly to zero.
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / n_steps) * update
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _bisect_partitions(
    partition_ids: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    sizes = np.bincount(partition_ids)[partition_ids]
    degrees = np.bincount(src, minlength=len(partition_ids)) + 1
    values = rng.normal(size=len(partition_ids))
    for _ in range(SMOOTHING_STEPS):
        values = (values + np.bincount(src, values[dst], len(partition_ids))) / degrees
        values -= np.bincount(partition_ids, values)[partition_ids] / sizes
        values /= np.sqrt(np.bincount(partition_ids, values**2))[partition_ids] + 1e-30
    order = np.lexsort((values, partition_ids))
    in_upper_half = np.empty(len(partition_ids), bool)
    in_upper_half[order] = positions_in_runs(partition_ids[order]) >= sizes[order] // 2
    return 2 * partition_ids + in_upper_half


def _refine_by_swapping(
    partition_ids: np.ndarray,
    n_partitions: int,
    src: np.ndarray,
    dst: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Swap equal numbers of nodes between each pair of partitions, highest gain first."""
    targets, gains = _find_best_moves(partition_ids, n_partitions, src, dst)
    # Use a random subset: moving all nodes at once would make neighbours oscillate between partitions.
    candidates = np.flatnonzero((gains > 0) & (rng.random(len(partition_ids)) < 0.7))
    candidates = candidates[
        np.lexsort((-gains[candidates], targets[candidates], partition_ids[candidates]))
    ]
    move_keys = partition_ids[candidates] * n_partitions + targets[candidates]
    reverse_keys = targets[candidates] * n_partitions + partition_ids[candidates]
    reverse_counts = np.searchsorted(
        move_keys, reverse_keys, "right"
    ) - np.searchsorted(move_keys, reverse_keys)
    candidates = candidates[positions_in_runs(move_keys) < reverse_counts]
    refined_ids = partition_ids.copy()
    refined_ids[candidates] = targets[candidates]
    return refined_ids


def _find_best_moves(
    partition_ids: np.ndarray, n_partitions: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's target partition and the reduction in cut edges from moving there.

    The target is the partition with the most neighbours of the node; ties go to the lowest ID.
    """
    pair_keys, edge_counts = np.unique(
        src * n_partitions + partition_ids[dst], return_counts=True
    )
    node, partition = np.divmod(pair_keys, n_partitions)
    best = np.lexsort((-edge_counts, node))[find_run_starts(node)]
    targets = partition_ids.copy()
    gains = np.zeros(len(partition_ids), np.int64)
    targets[node[best]], gains[node[best]] = partition[best], edge_counts[best]
    is_internal = partition == partition_ids[node]
    gains[node[is_internal]] -= edge_counts[is_internal]
    return targets, gains
