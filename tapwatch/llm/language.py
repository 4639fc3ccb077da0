"""Hierarchical language identification: predict the language family, then the language within it.

A one-vs-rest linear SVM per family selects the family. Within that family, one-vs-one SVMs vote
on the language, so each only weights the features that separate its pair. Features are the hashed
byte n-grams of the full text. The classifiers are trained in parallel, one per Spark group.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tapwatch.functions.expressions import with_columns
from tapwatch.llm.batches import map_texts, temp_column_name, with_struct_fields
from tapwatch.operators.relational import collect_bounded, create_local_df
from tapwatch.session import broadcast, short_lived_staging, stage

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Each unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "dravidian": "kn ml ta te".split(),
    "semitic": "am ar he mt".split(),
    "austronesian": "id jv ms su tl".split(),
}

_FEATURE_BITS = 16
_DIMENSIONS = 1 << _FEATURE_BITS
_MAX_LANGUAGES = 256
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_EPOCHS = 12
_SVM_COST = 10.0
_MARGIN_TO_LOG_ODDS = 5.0


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's hashed 2- to 4-byte n-grams as the indices and values of an L2-normalised sparse vector."""
    data = np.frombuffer(
        f" {text.lower()}   ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    ngrams = np.concatenate(
        [four_grams, four_grams & np.uint32(0xFFFFFF), four_grams & np.uint32(0xFFFF)]
    )
    hashes = np.sort(ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS))
    run_ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True))
    values = 1 + np.log(np.diff(run_ends, prepend=-1), dtype=np.float32)
    return hashes[run_ends].astype(np.int32), values / math.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with SVM weights for each family and each language pair within a family."""

    families: list[list[str]]
    family_machines: list[np.ndarray]
    pair_machines: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and a confidence score.

        Confidence increases with the family's margin, its lead over the runner-up, and the language's
        smallest one-vs-one margin.
        """
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = features(text)
        family_margins = [
            float(weights[indices] @ values) for weights in self.family_machines
        ] or [math.inf]
        languages = self.families[family_margins.index(max(family_margins))]
        best, second_best = [*sorted(family_margins, reverse=True), -math.inf][:2]

        pair_margins = {language: [math.inf] for language in languages}
        for lang_a, lang_b in combinations(languages, 2):
            margin = float(self.pair_machines[lang_a, lang_b][indices] @ values)
            pair_margins[lang_a].append(margin)
            pair_margins[lang_b].append(-margin)
        predicted = max(
            languages,
            key=lambda lang: (
                sum(margin > 0 for margin in pair_margins[lang]),
                min(pair_margins[lang]),
            ),
        )
        return predicted, _margin_to_confidence(
            min(best, (best - second_best) / 2)
        ) * _margin_to_confidence(min(pair_margins[predicted]))


def _margin_to_confidence(margin: float) -> float:
    return (1 + math.tanh(_MARGIN_TO_LOG_ODDS * margin / 2)) / 2


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, with an equal quota per language.

    Rows with a null language or no letters are ignored, and duplicates count once. Sampling uses a hash
    of the text, so reruns are deterministic. With no training examples, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    examples = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    examples = examples.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'").withColumn(
        "draw", xxhash64(lit(seed), "text")
    )
    with short_lived_staging(spark):
        hashes = stage(examples.select("lang", "draw").distinct())
        language_rows = collect_bounded(
            hashes.select("lang").distinct(), _MAX_LANGUAGES, "languages"
        )
        groups = _group_by_family(sorted(row.lang for row in language_rows), families)
        if len(language_rows) < 2:
            return LanguageModel(groups, [], {})
        sampled_hashes = select_smallest_hashes(
            hashes, max(max_examples // len(language_rows), 1)
        )
        return _fit_classifiers(
            examples.join(
                F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi"
            ).distinct(),
            groups,
            seed,
        )


def select_smallest_hashes(hashes: DataFrame, quota: int) -> DataFrame:
    """Return the ``quota`` smallest of the distinct 64-bit hashes in ``draw`` for each ``lang``.

    Hashes are first counted in 64 buckets, each twice as wide as the previous one. Only the buckets needed
    to fill the quota are ranked, so a task gets about twice the quota regardless of language skew.
    """
    bucketed = with_columns(hashes, range_no="length(bin(draw ^ shiftleft(1L, 63)))")
    bucket_counts = bucketed.groupBy("lang", "range_no").count()
    cumulative_counts = with_columns(
        bucket_counts,
        below="sum(count) OVER (PARTITION BY lang ORDER BY range_no) - count",
    )
    candidates = bucketed.join(
        F.broadcast(cumulative_counts.filter(f"below < {quota}")),
        ["lang", "range_no"],
        "left_semi",
    )
    ranked = with_columns(
        candidates, place="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    )
    return ranked.filter(f"place <= {quota}").select("lang", "draw")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    grouped = defaultdict(list)
    for language in languages:
        base_code = language.lower().replace("_", "-").partition("-")[0]
        grouped[
            family_by_language.get(language)
            or family_by_language.get(base_code)
            or (base_code,)
        ].append(language)
    return list(grouped.values())


def _fit_classifiers(
    sample: DataFrame, groups: list[list[str]], seed: int
) -> LanguageModel:
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    label_maps = [{lang_a: 1, lang_b: -1} for lang_a, lang_b in pairs]
    if len(groups) > 1:
        label_maps += [
            {
                language: 1 if group is target else -1
                for group in groups
                for language in group
            }
            for target in groups
        ]
    label_rows = [
        (classifier_id, *item)
        for classifier_id, label_map in enumerate(label_maps)
        for item in label_map.items()
    ]
    labels = create_local_df(
        sample.sparkSession,
        label_rows,
        {"machine": "int", "lang": "string", "side": "int"},
    )

    examples = with_struct_fields(
        sample,
        map_texts(col("text"), features, "places array<int>, values array<float>"),
    )
    trained = (
        examples.drop("text")
        .join(F.broadcast(labels), "lang")
        .groupBy("machine")
        .applyInArrow(
            lambda table: _train_linear_svm(table, seed), "machine int, weights binary"
        )
    )
    classifiers = [
        np.frombuffer(weights, np.float32) for _, weights in sorted(trained.collect())
    ]
    return LanguageModel(
        groups, classifiers[len(pairs) :], dict(zip(pairs, classifiers))
    )


def _train_linear_svm(examples: pa.Table, seed: int) -> pa.Table:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    indices, values = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("places", "values")
    )
    labels = examples["side"].to_pylist()
    # Weight both classes equally to correct for class imbalance.
    ridge = {
        label: labels.count(label) / (len(labels) * _SVM_COST) for label in (1, -1)
    }
    weights = np.zeros(_DIMENSIONS)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(labels)):
            label = labels[row]
            gradient = (
                label * (weights[indices[row]] @ values[row])
                - 1
                + ridge[label] * duals[row]
            )
            if step := max(-gradient / (1 + ridge[label]), -duals[row]):
                duals[row] += step
                weights[indices[row]] += step * label * values[row]
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column with the predicted language and its score.

    The model is safe to broadcast: each classifier has a fixed size and the number of languages is bounded.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return map_texts(
        col("text"),
        lambda text: broadcast_model.value.predict(text),
        "lang_pred string, score double",
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both computed from ``text`` alone.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Text is never truncated, and ties are broken by language name. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. Existing
    ``lang_pred`` and ``score`` columns are replaced; other columns pass through, including nulls.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_languages`` predicts a language with at least ``min_score``.

    Text on a classifier's decision boundary, such as text in an unknown script, scores about 0.5.
    """
    prediction_col = temp_column_name()
    scored = docs.withColumn(prediction_col, _predict_language(docs, model))
    return scored.filter(
        (col(prediction_col)["lang_pred"] != UNDETERMINED)
        & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)
