"""Quality classifier on random-indexing word vectors.

Every token has a sparse random index vector.  A token's word vector is the sum
of the index vectors of its neighbours over the whole corpus, so tokens used
alike point the same way.  Tokens share ``BUCKETS`` hashed places, which bounds the
table at 1 MB whatever the vocabulary.  A document is the mean and spread of
its word vectors, how alike neighbouring words are, and its length.  A network
with one hidden layer reads that, and a temperature fitted on rows that it was
not trained on calibrates its probabilities.

Only the text is an input.  Null and blank texts get a score like any other.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, SIZE = 8192, 32
#: Labelled documents to learn from; they are collected, a kilobyte each.
MOST_LABELLED = 12_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Places(dict):
    """Bucket by token; cleared when there are very many."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = place = zlib.crc32(token.encode("utf-8", "replace")) % BUCKETS
        return place


_places = _Places()


def tokens(text: str) -> np.ndarray:
    return np.array(list(map(_places.__getitem__, TOKEN.findall(text))), np.int64)


def _index_vectors(seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Two places with a sign each, for every bucket."""
    random = np.random.default_rng(seed)
    return random.integers(0, SIZE, (2, BUCKETS)), random.choice([-1.0, 1.0], (2, BUCKETS))


def _neighbour_sums(batches):
    at, sign = _index_vectors()
    sums = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for start in range(0, len(batch), 500):
            # -1 parts the documents.
            found = np.concatenate([x for t in batch["text"].iloc[start:start + 500] for x in (tokens(t), [-1])])
            left, right = found[:-1], found[1:]
            both = (left >= 0) & (right >= 0)
            left, right = left[both], right[both]
            for word, neighbour in ((left, right), (right, left)):
                for k in (0, 1):
                    sums += np.bincount(word * SIZE + at[k][neighbour], sign[k][neighbour], len(sums))
    table = pd.DataFrame(sums.reshape(BUCKETS, SIZE), columns=[f"v{i}" for i in range(SIZE)])
    table.insert(0, "bucket", range(BUCKETS))
    yield table[table.iloc[:, 1:].any(axis=1)]


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Word vectors from all documents: one row of unit length per bucket."""
    names = [f"v{i}" for i in range(SIZE)]
    sums = documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _neighbour_sums, "bucket int, " + ", ".join(f"{n} double" for n in names))
    table = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[table["bucket"]] = table[names]
    # Logarithms keep a few very frequent neighbours from drowning the rest.
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """A document as 2 * SIZE + 2 numbers."""
    found = tokens(text)
    if not len(found):
        return np.zeros(2 * SIZE + 2, np.float32)
    count = total = squares = alike = 0
    last = np.zeros((0, SIZE), np.float32)
    for at in range(0, len(found), 1 << 16):  # very long texts in steps of 8 MB
        each = vectors[found[at:at + (1 << 16)]]
        joined = np.concatenate([last, each])
        alike += np.einsum("ij,ij->", joined[1:], joined[:-1])
        total, squares, count, last = total + each.sum(0), squares + np.einsum("ij,ij->j", each, each), count + len(each), each[-1:]
    mean = total / count
    spread = np.sqrt(np.maximum(squares / count - mean ** 2, 0))
    return np.concatenate([mean, spread, [alike / max(count - 1, 1), np.log1p(count)]]).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.maximum((rows - self.centre) / self.scale @ self.layers[0] + self.layers[1], 0)
        return hidden @ self.layers[2] + self.layers[3]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -60, 60)))

    def score(self, text: Column) -> Column:
        """Probability that the text is of good quality."""
        @F.pandas_udf("double")
        def each(texts: pd.Series) -> pd.Series:
            rows = np.array([pooled(t, self.vectors) for t in texts], np.float32).reshape(-1, 2 * SIZE + 2)
            return pd.Series(self.probabilities(rows))

        return each(F.coalesce(text, F.lit("")))


def fit(vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 60, seed: int = 1) -> QualityModel:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held, learn = order[:len(rows) // 5], order[len(rows) // 5:]
    width = 2 * SIZE + 2
    layers = [random.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    if not len(rows):
        return QualityModel(vectors, np.zeros(width), np.ones(width), [0 * x for x in layers])
    model = QualityModel(vectors, rows[learn].mean(0), rows[learn].std(0) + 1e-4, layers)
    first, second, step = [0 * x for x in layers], [0 * x for x in layers], 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(learn), max(len(learn) // 128, 1)):
            inputs = (rows[batch] - model.centre) / model.scale
            inner = inputs @ layers[0] + layers[1]
            out = np.maximum(inner, 0)
            error = (1 / (1 + np.exp(-np.clip(out @ layers[2] + layers[3], -60, 60))) - labels[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(0), out.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] -= 0.003 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(rows[held]), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean()
        model.temperature = min(np.geomspace(0.5, 10, 60), key=loss)
    return model


def train(documents: DataFrame, labelled: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """Learn from ``labelled`` (doc_id, quality 0 or 1): its first ``most`` rows in hashed order.

    Word vectors come from all ``documents`` (doc_id, text).
    """
    vectors = word_vectors(documents)
    sample = labelled.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "row": [pooled(t, vectors) for t in batch["text"]]})

    # The sample is bounded by ``most`` and 12 bytes a row.
    chosen = documents.join(F.broadcast(sample), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality")
    table = chosen.select("quality", "text").mapInPandas(features, "quality int, row array<float>").toPandas()
    rows = np.array(table["row"].tolist(), np.float32).reshape(-1, 2 * SIZE + 2)
    order = np.lexsort(rows.T) if len(rows) else []  # the order of arrival may differ from run to run
    return fit(vectors, rows[order], table["quality"].to_numpy(np.float64)[order])
