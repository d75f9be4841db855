"""Language identification in two steps: the family, then the language in it.

Linear support vector machines on hashed letter trigrams tell families apart,
and within a family one machine for each pair of languages votes.  The
machines are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.llm.batches import text_slices

#: Languages (ISO 639-1) by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
}

#: Labelled texts for each language that the machines are fitted on, about.
SAMPLE_PER_LANGUAGE = 400

UNDETERMINED = "und"
BUCKETS = 4096

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigram_profile(text: str) -> np.ndarray | None:
    """The unit vector of a text's trigrams of UTF-8 bytes, in lower case and
    with one space for whatever is no letter; None if it has no letter."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):
        return None
    data = np.frombuffer(f"  {letters}  ".encode(), np.uint8).astype(np.uint32)
    codes = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> 20
    counts = np.sqrt(np.bincount(codes, minlength=BUCKETS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_machine(rows: np.ndarray, sides: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """The weights (bias last) of a linear support vector machine for
    ``sides`` of +1 and -1, by dual coordinate descent on the squared hinge
    loss."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, alpha = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    norms = np.einsum("ij,ij->i", rows, rows) + 0.5 / cost
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sides[i] * float(rows[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - slope / norms[i], 0.0)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * sides[i]) * rows[i]
                alpha[i] = new
    return weights


@dataclass
class Voters:
    """One machine for each pair of classes."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, names: np.ndarray) -> Voters:
        classes = sorted(set(names))
        pairs = list(combinations(range(len(classes)), 2))
        machines = []
        for a, b in pairs:
            chosen = np.isin(names, [classes[a], classes[b]])
            machines.append(fit_machine(rows[chosen], np.where(names[chosen] == classes[a], 1.0, -1.0)))
        return cls(classes, pairs, np.stack(machines) if machines else None)

    def vote(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class number that most machines choose for each row (by their
        summed confidence if tied) and the mean confidence in it, 0.5 to 1."""
        if self.weights is None:
            return np.zeros(len(rows), int), np.ones(len(rows))
        sure = 1 / (1 + np.exp(-4 * (rows @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes, sums = np.zeros((2, len(rows), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += sure[:, k] >= 0.5
            votes[:, b] += sure[:, k] < 0.5
            sums[:, a] += sure[:, k]
            sums[:, b] += 1 - sure[:, k]
        means = sums / (len(self.classes) - 1)
        best = np.argmax(votes + means / 2, axis=1)
        return best, means[np.arange(len(rows)), best]


@dataclass
class LanguageModel:
    """``families`` tells families apart, ``members`` the languages in each."""

    families: Voters
    members: dict[str, Voters]

    @classmethod
    def fit(cls, rows: np.ndarray, languages: np.ndarray, families: Mapping[str, Iterable[str]]) -> LanguageModel:
        family_of = {language: family for family, group in families.items() for language in group}
        of = np.array([family_of.get(x, f"only {x}") for x in languages], object)
        return cls(Voters.fit(rows, of),
                   {f: Voters.fit(rows[of == f], languages[of == f]) for f in sorted(set(of))})

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, sure = self.families.vote(rows)
        names = np.empty(len(rows), object)
        for k, family in enumerate(self.families.classes):
            chosen = np.flatnonzero(best == k)
            if len(chosen):
                inner, inner_sure = self.members[family].vote(rows[chosen])
                names[chosen] = np.array(self.members[family].classes, object)[inner]
                sure[chosen] *= inner_sure
        return names, sure


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE,
                    families: Mapping[str, Iterable[str]] = FAMILIES) -> LanguageModel | None:
    """A model fitted on about ``per_language`` texts of each language, chosen
    by the hash of their id.  Texts without a letter and rows without a
    language take no part; None if nothing is left."""
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                               F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    span = 1 << 20
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items()
                            for x in (lang, min(span, -(-span * per_language // n)))])
    sample = labelled.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(span)) < limits[F.col("lang")])

    def profiles(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(source, 1):
            rows = [trigram_profile(t) for t in part.column(1).to_pylist()]
            kept = [i for i, x in enumerate(rows) if x is not None]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(kept, pa.int64())), part.column(2).take(pa.array(kept, pa.int64())),
                 pa.array([rows[i].astype(np.float16).tobytes() for i in kept], pa.binary())],
                ["id", "lang", "profile"])

    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(profiles, f"id {id_type}, lang string, profile binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["lang", "id", "profile"])
    matrix = np.stack([np.frombuffer(x, np.float16) for x in rows["profile"]]).astype(np.float32)
    return LanguageModel.fit(matrix, rows["lang"].to_numpy(object), families)


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                      language_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its score,
    0 to 1; their names must be free.  A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model."""
    from pyspark.sql.types import DoubleType, StringType, StructType

    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(source, at):
            names, scores = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
            found = [(i, p) for i, t in enumerate(part.column(at).to_pylist())
                     if t and model and (p := trigram_profile(t)) is not None]
            if found:
                lines = [i for i, _ in found]
                names[lines], scores[lines] = model.predict(np.stack([p for _, p in found]))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*part.schema.names, language_name, score_name])

    schema = StructType([*docs.schema.fields]).add(language_name, StringType()).add(score_name, DoubleType())
    return docs.mapInArrow(batches, schema)


def held_out(id_col: Column) -> Column:
    """A fixed third of the rows, by the checksum of their id, that no model
    learns from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % 3 == 1
