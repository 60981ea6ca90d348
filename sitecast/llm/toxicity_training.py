"""Train the toxicity model on a bounded sample of labelled texts, which may be sentences or whole documents.

Training uses multiple-instance learning (Andrews et al., 2002). Every sentence of a clean text is labelled clean. A
toxic text has at least one toxic sentence, so its highest-scoring sentences are labelled toxic, and the labels and the
SVM are refined alternately. Some toxic sentences are augmented by inserting a character into each insult, which makes
the margin robust to such obfuscation (virtual examples; Schölkopf et al., 1996). Words in the sample that the SVM
classifies as toxic on their own become the insult lexicon for gapped matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from sitecast.functions.columns import quoted
from sitecast.llm.arrays import (
    enumerate_rows,
    lengths_to_offsets,
    reduce_rows,
    row_slices,
    run_offsets,
)
from sitecast.llm.frames import store
from sitecast.llm.gapped_words import GappedWordMatcher
from sitecast.llm.string_kernel import KernelConfig, LandmarkKernel
from sitecast.llm.texts import sanitize_text
from sitecast.llm.toxicity import TokenizedSentences, ToxicityModel, logistic
from sitecast.sources.scratch import materialize

# Landmarks are selected through cues: word prefixes of these lengths, so that a word's inflections are counted together.
_CUE_LENGTHS = (3, 4, 5, 6, 7, 9, 32)
_LANDMARKS_PER_CUE = 3
_MIN_ASSOCIATION = 3.0
_EXPLAINED = 0.85
_PURITY_POWER = 4

# Every nth toxic sentence is also added to the training set in obfuscated form.
_DISGUISED_EVERY = 4
_COST = 1.0
_CURVE_PENALTY = 0.3
_WORDS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample limits and hyperparameters for training the toxicity model.

    max_texts, max_bytes: the sample size limits, applied to each of the two labels.
    n_cues: the number of word prefixes of each length considered during landmark selection.
    n_clean_sentences: the number of random clean sentences to train on; each refinement adds as many hard negatives.
    least_share: the fraction of an unknown word's letters that must belong to an insult for the rest to count as gaps.
    passage_words: the span, in words, within which insults are counted together.
    """

    max_texts: int = 2000
    max_bytes: int = 5 << 20
    n_cues: int = 500
    n_clean_sentences: int = 3000
    n_landmarks: int = 192
    kernel: KernelConfig = KernelConfig()
    least_share: float = 0.5
    passage_words: int = 250
    refinements: int = 3
    seed: int = 0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on the documents labelled 0 (clean) or 1 (toxic) in `labels`.

    Documents are sampled in Spark by id hash, and only the sample is collected. Other labels and null ids are ignored,
    and conflicting labels resolve to toxic. Rows are deduplicated by id, keeping the maximum text, and then by text.
    If either class is missing, or nothing separates the two, the model scores every text 0.
    """
    doc_id = col(quoted(id_col)).cast("bigint").alias("id")
    label_df = labels.select(
        doc_id, col(quoted(label_col)).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_df = (
        label_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "id", "semi")
    )
    label_df = materialize(
        label_df.withColumn("draw", xxhash64(lit(training.seed), "id"))
    )
    clean, toxic = (
        label_df.filter(col("label") == label).orderBy("draw").limit(training.max_texts)
        for label in (0, 1)
    )

    texts = docs.select(doc_id, sanitize_text(text_col).alias("text")).join(
        broadcast(clean.union(toxic)), "id"
    )
    texts = texts.groupBy("id", "label", "draw").agg(F.max("text").alias("text"))
    texts = texts.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    texts = texts.withColumns(
        {"digest": xxhash64("text"), "size": octet_length("text") + 1}
    )
    texts = store(texts.filter(col("size") <= training.max_bytes))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("draw", "digest")
    )
    within_budget = texts.select(
        "digest", (cumulative_bytes <= training.max_bytes).alias("fits")
    ).filter("fits")
    sample = texts.join(broadcast(within_budget), "digest").toArrow().sort_by("digest")
    base_rate = label_df.agg(avg("label")).first()[0]
    return fit_sample(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy() == 1,
        base_rate,
        training,
    )


def fit_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    base_rate: float,
    training: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Fit the model on in-memory texts and calibrate it to `base_rate`, the fraction of toxic texts in the corpus."""
    untrained = ToxicityModel(
        texts[:0],
        training.kernel,
        np.zeros(0),
        0,
        GappedWordMatcher([], texts[:0], 1),
        0,
        np.zeros(0),
    )
    if is_toxic.all() or not is_toxic.any():
        return untrained
    sentences = TokenizedSentences.of(texts)
    n_benign = training.n_landmarks // 4
    landmark_ids, initial_scores = _select_landmarks(
        sentences, is_toxic, training.n_landmarks - n_benign, training.n_cues
    )
    if len(landmark_ids) == 0:
        return untrained

    text_ids = enumerate_rows(np.diff(sentences.sentence_offsets))[0]
    clean_sentences = np.flatnonzero(~is_toxic[text_ids])
    clean_words = sentences.words[
        np.repeat(~is_toxic[text_ids], np.diff(sentences.word_offsets))
    ]
    negatives = np.random.default_rng(training.seed).permutation(clean_sentences)[
        : training.n_clean_sentences
    ]
    margins = (
        2
        * reduce_rows(
            initial_scores[sentences.words], sentences.word_offsets, np.maximum
        )
        - 1
    )
    obfuscated = sentences
    for refinement in range(training.refinements):
        max_margins = reduce_rows(margins, sentences.sentence_offsets, np.maximum)[
            text_ids
        ]
        positives = np.flatnonzero(
            is_toxic[text_ids]
            & (margins >= np.minimum(max_margins, 0))
            & (margins > -1)
        )
        hard_negatives = np.argsort(-margins[clean_sentences])[
            : training.n_clean_sentences
        ]
        negatives = np.union1d(negatives, clean_sentences[hard_negatives])

        landmarks = sentences.vocabulary.take(landmark_ids)
        kernel = LandmarkKernel(landmarks, training.kernel)
        whitening = _inverse_sqrt(kernel.matrix(landmarks))
        subsets = [(sentences, negatives, -1), (sentences, positives, 1)]
        if refinement > 0:
            subsets.append((obfuscated, positives[::_DISGUISED_EVERY], 1))
        coefs, bias = _fit_svm(
            [
                block
                for subset in subsets
                for block in _signed_features(*subset, kernel, whitening)
            ]
        )
        weights = whitening @ coefs
        word_scores = kernel.weighted_sums(sentences.vocabulary, weights)
        margins = sentences.sums(word_scores) + bias
        obfuscated = _obfuscate_insults(
            sentences, word_scores + bias > 0, [training.seed, refinement]
        )
        if refinement == 0:
            # Add the benign words that contribute most to false positives as landmarks, so the SVM can separate them.
            fp_impact = (
                np.bincount(clean_words, minlength=len(word_scores))
                * np.maximum(word_scores, 0) ** 3
            )
            landmark_ids = np.union1d(
                landmark_ids,
                np.argsort(-fp_impact)[: min(n_benign, np.count_nonzero(fp_impact))],
            )

    insults = sentences.vocabulary.filter(
        (word_scores + bias > 0) & (word_scores > 0)
    ).to_pylist()
    insults = GappedWordMatcher(
        insults, sentences.vocabulary.take(np.unique(clean_words)), training.least_share
    )
    deobfuscated = sentences.with_gaps_closed(insults)
    word_scores = np.pad(
        word_scores, (0, len(deobfuscated.vocabulary) - len(word_scores))
    )
    calibration = _fit_calibration(
        deobfuscated.evidence(word_scores + bias, training.passage_words), is_toxic
    )
    calibration[0] += np.log(
        base_rate / (1 - base_rate) * (~is_toxic).sum() / is_toxic.sum()
    )
    return ToxicityModel(
        landmarks,
        training.kernel,
        weights,
        bias,
        insults,
        training.passage_words,
        calibration,
    )


def _obfuscate_insults(
    sentences: TokenizedSentences, is_insult: np.ndarray, seed: list[int]
) -> TokenizedSentences:
    """Return the sentences with `*`, which occurs in no word, inserted at a random position in each insult."""
    insults = sentences.vocabulary.filter(is_insult).to_pylist()
    positions = np.random.default_rng(seed).integers(
        1, [max(len(word), 2) for word in insults]
    )
    obfuscated = pa.array(
        [f"{word[:pos]}*{word[pos:]}" for word, pos in zip(insults, positions)],
        "string",
    )
    return replace(
        sentences,
        vocabulary=pc.replace_with_mask(sentences.vocabulary, is_insult, obfuscated),
    )


def _select_landmarks(
    sentences: TokenizedSentences, is_toxic: np.ndarray, limit: int, n_cues: int
) -> tuple[np.ndarray, ...]:
    """Return the ids of the words most associated with toxic texts, and an initial toxicity score for every word.

    Cues are selected greedily by log-likelihood ratio. Each one down-weights the toxic texts that contain it, so rarer
    kinds of abuse are still covered and benign words from a heavily duplicated text are not selected.
    """
    vocab_size = len(sentences.vocabulary)
    landmark_ids = []
    word_scores = np.zeros(vocab_size)
    token_text_ids = enumerate_rows(np.diff(sentences.text_offsets))[0]
    word_ids, text_ids = _distinct_pairs(sentences.words, token_text_ids)
    in_toxic = is_toxic[text_ids]
    if in_toxic.all() or not in_toxic.any():
        return np.array(landmark_ids, np.int64), word_scores
    toxic_rate = in_toxic.mean()
    toxic_excess = np.bincount(
        word_ids, np.where(in_toxic, 1 - toxic_rate, -toxic_rate), vocab_size
    )

    cue_words, postings, n_clean = [], [], []
    for length in _CUE_LENGTHS:
        word_to_cue = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        cue_ids, cue_texts = _distinct_pairs(word_to_cue[word_ids], text_ids)
        offsets = run_offsets(cue_ids)
        toxic = np.bincount(cue_ids, is_toxic[cue_texts])
        clean = np.bincount(cue_ids, ~is_toxic[cue_texts])
        for best in np.argsort(
            -_log_likelihood_ratio(toxic, clean, toxic_rate), kind="stable"
        )[:n_cues]:
            cue_words.append(np.flatnonzero(word_to_cue == best))
            postings.append(cue_texts[offsets[best] : offsets[best + 1]].copy())
            n_clean.append(clean[best])

    offsets = lengths_to_offsets([len(ids) for ids in postings])
    cue_texts = np.concatenate(postings)
    weights = is_toxic * 1.0
    n_clean = np.array(n_clean)
    is_candidate = np.ones(len(cue_words), bool)
    while len(landmark_ids) < limit:
        association = (
            _log_likelihood_ratio(
                reduce_rows(weights[cue_texts], offsets), n_clean, toxic_rate
            )
            * is_candidate
        )
        best = association.argmax()
        if association[best] < (
            _MIN_ASSOCIATION if landmark_ids else np.finfo(float).tiny
        ):
            break
        words = cue_words[best][toxic_excess[cue_words[best]] > 0]
        purity = 1 - n_clean[best] / len(postings[best]) / (1 - toxic_rate)
        # Correct for multiple comparisons: some words reach an association of about log(vocab_size) by chance alone.
        confidence = min(1, association[best] / np.log(vocab_size) / 2)
        word_scores[words] = np.maximum(
            word_scores[words], confidence * purity**_PURITY_POWER
        )
        words = words[
            np.argsort(-toxic_excess[words], kind="stable")[:_LANDMARKS_PER_CUE]
        ]
        landmark_ids.extend(words)
        toxic_excess[words], is_candidate[best] = 0, len(words) > 0
        weights[postings[best]] *= _EXPLAINED if len(words) else 1
    return np.array(landmark_ids[:limit], np.int64), word_scores


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return each cue's log-likelihood ratio for being overrepresented in toxic texts, or 0 if it is not."""
    smoothed_rate = (toxic + toxic_rate) / (toxic + clean + 1)
    ratio = toxic * np.log(smoothed_rate / toxic_rate) + clean * np.log(
        (1 - smoothed_rate) / (1 - toxic_rate)
    )
    return np.where(smoothed_rate > toxic_rate, ratio, 0)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return the Nyström map from landmark kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def _signed_features(
    sentences: TokenizedSentences,
    indices: np.ndarray,
    sign: int,
    kernel: LandmarkKernel,
    whitening: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the Nyström features of the selected sentences in batches, with a bias column, multiplied by `sign`."""
    lengths = np.diff(sentences.word_offsets)[indices]
    for batch in row_slices(lengths_to_offsets(lengths), _WORDS_AT_ONCE):
        row_ids, positions = enumerate_rows(lengths[batch])
        words = sentences.words[
            sentences.word_offsets[indices[batch]][row_ids] + positions
        ]
        distinct, inverse = np.unique(words, return_inverse=True)
        sums = reduce_rows(
            kernel.matrix(sentences.vocabulary.take(distinct))[inverse],
            lengths_to_offsets(lengths[batch]),
        )
        yield sign * np.column_stack([sums @ whitening, np.ones(len(sums))])


def _fit_svm(blocks: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss by Newton's method in the primal, and return its weights and bias."""

    def loss(solution: np.ndarray) -> float:
        return solution @ solution + _COST * sum(
            np.square(np.maximum(1 - block @ solution, 0)).sum() for block in blocks
        )

    solution = np.zeros(blocks[0].shape[1])
    while True:
        hessian = np.eye(len(solution)) / _COST
        rhs = np.zeros(len(solution))
        for block in blocks:
            support_vectors = block[block @ solution < 1]
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0)
        newton_point = np.linalg.solve(hessian, rhs)
        candidate = min(
            (
                solution + (newton_point - solution) / damping
                for damping in (1, 4, 16, 64)
            ),
            key=loss,
        )
        if loss(candidate) >= loss(solution) * (1 - 1e-6):
            return solution[:-1], solution[-1]
        solution = candidate


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression, using a fixed bound on the Hessian to guarantee convergence."""
    inverse_bound = np.linalg.inv(
        features.T @ features / 4 + _CURVE_PENALTY * np.eye(features.shape[1])
    )
    coefs = np.zeros(features.shape[1])
    while True:
        update = inverse_bound @ (
            features.T @ (is_toxic - logistic(features @ coefs))
            - _CURVE_PENALTY * coefs
        )
        coefs += update
        if np.abs(update).max() < 1e-6:
            return coefs
