"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often byte trigrams of their lower-cased letters occur.  Linear
support vector machines tell families apart one against the rest, and each pair of related
languages apart; within a family the language that wins most of its duels is chosen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table
from ordercraft.llm.training import fit_in_task, is_held_out, training_sample

# Closely related languages, by ISO 639-1 code.  A language of no family here is one of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
    "finnic": "et fi",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}

UNDETERMINED = "und"
FEATURE_BITS = 13
SAMPLE_PER_LANGUAGE = 1200
PASSES = 8
REGULARISATION = 1e-4

LETTER = regex.compile(r"\p{L}")
# ASCII letters and all bytes of other characters stay; everything else separates words.
KEPT = np.array([c if c >= 0x80 or 97 <= c <= 122 else 0 for c in range(256)], np.uint32)


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members.split()), language)


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte trigrams, scaled to length 1."""
    data = KEPT[np.frombuffer((text.lower() + "   ").encode("utf-8", "replace"), np.uint8)]
    data = data[(data > 0) | (np.append(0, data[:-1]) > 0)]  # one separator between words
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    buckets = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    profile = np.sqrt(np.bincount(buckets, minlength=1 << FEATURE_BITS)).astype(np.float32)
    return profile / max(1e-9, float(np.sqrt(profile @ profile)))


def fit_svm(profiles: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights of a linear SVM (the last is the bias), by averaged stochastic subgradient steps on the hinge loss."""
    rng = np.random.default_rng(0)
    weights = np.zeros(profiles.shape[1] + 1, np.float32)
    average = np.zeros_like(weights)
    balance = np.where(signs > 0, len(signs) / max(1, 2 * (signs > 0).sum()), len(signs) / max(1, 2 * (signs < 0).sum()))
    steps = PASSES * len(signs)
    step = 0
    for _ in range(PASSES):
        for i in rng.permutation(len(signs)):
            step += 1
            rate = 1 / (REGULARISATION * (step + 1 / REGULARISATION))
            weights[:-1] *= 1 - rate * REGULARISATION
            if signs[i] * (profiles[i] @ weights[:-1] + weights[-1]) < 1:
                weights[:-1] += rate * balance[i] * signs[i] * profiles[i]
                weights[-1] += rate * balance[i] * signs[i] * 0.1
            if step > steps // 2:
                average += weights
    return average / max(1, steps - steps // 2)


def train(sample: pd.DataFrame) -> dict:
    """Machines for families and for pairs of related languages, from rows of ``text`` and ``label``."""
    sample = sample[np.array([bool(LETTER.search(text)) for text in sample["text"]], bool)]
    profiles = np.array([trigram_profile(text) for text in sample["text"]], np.float32)
    languages = sample["label"].to_numpy(object)
    families = np.array([family_of(language) for language in languages], object)
    members = defaultdict(list)
    for language in sorted(set(languages)):
        members[family_of(language)].append(language)
    rest = {
        family: fit_svm(profiles, np.where(families == family, 1, -1)) for family in members if len(members) > 1
    }
    duels = {}
    for related in members.values():
        for a, b in combinations(related, 2):
            either = (languages == a) | (languages == b)
            duels[a, b] = fit_svm(profiles[either], np.where(languages[either] == a, 1, -1))
    return {"members": dict(members), "families": rest, "duels": duels}


def _chance(weights: np.ndarray, profile: np.ndarray) -> float:
    """A margin as a number between 0 and 1."""
    return float(1 / (1 + np.exp(-4 * (profile @ weights[:-1] + weights[-1]))))


def identify(model: dict, text: str | None) -> tuple[str, float]:
    """The language of a text and a score from 0 to 1; undetermined without a letter."""
    if not text or not model["members"] or not LETTER.search(text):
        return UNDETERMINED, 0.0
    profile = trigram_profile(text)
    chances = {family: _chance(weights, profile) for family, weights in model["families"].items()}
    family = max(chances, key=chances.get) if chances else next(iter(model["members"]))
    related = model["members"][family]
    wins = dict.fromkeys(related, 0.0)
    for a, b in combinations(related, 2):
        chance = _chance(model["duels"][a, b], profile)
        # A won duel counts 1, and its clearness decides between equals.
        wins[a] += (chance >= 0.5) + chance / len(related)
        wins[b] += (chance < 0.5) + (1 - chance) / len(related)
    best = max(wins, key=wins.get)
    duels = [_chance(w, profile) if best == a else 1 - _chance(w, profile) for (a, b), w in model["duels"].items() if best in (a, b)]
    return best, chances.get(family, 1.0) * min(duels, default=1.0)


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Learned from the ``lang`` of at most ``per_language`` documents of each language, none of them held out.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    model = fit_in_task(training_sample(docs, labels, per_language), train)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([identify(shared.value, text) for text in batch], columns=["lang_pred", "score"])

    return docs.select("doc_id", is_held_out().alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def identify_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the corpus."""
    return identify_languages(documents_table(spark, tables_dir))
