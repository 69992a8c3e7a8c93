"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both models are first-order Markov chains over the characters used in keys and identifiers. Bigram
counting for training and scoring both use only built-in Spark functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    initcap,
    instr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from wardlens.llm import frames

_SYMBOLS = "+/_-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _SYMBOLS,
)
ALPHABET = "".join(_CHARACTER_CLASSES)
ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class model, which smooths bigrams unseen in training.
_CLASS_WEIGHT = 0.25

# Common words in source code and configuration identifiers.
_IDENTIFIER_WORDS = """
abstract access account action adapter add address api application array async attribute auth base
batch block buffer build button cache callback change check child class client close code column
command common component config connection content context controller core count create current
data database default delete description dialog directory display document download element enable
entry error event exception execute export factory field file filter find format function get graph
group handler header helper http image import index input instance interface item java json key
layout length level library link list load local log main manager map max message method min model
module name network node number object option order output package page parameter parse path plugin
process project property provider public query queue read remove render request resource response
result row schema search security select server service session set size source src start state
static status stream string style system table task test text thread time type update url user
util value version view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Stores log P(b | a, random) - log P(b | a, ordinary) for each bigram (a, b) of `ALPHABET`."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the random-vs-ordinary log-likelihood ratio (nats) of a string over `ALPHABET`."""
        ratio_table = from_json(lit(str(list(self.log_ratios))), "array<double>")
        char_indices = transform(
            split(value, ""), lambda char: instr(lit(ALPHABET), char) - 1
        )

        def sum_log_ratios(indices: Column) -> Column:
            ratios = transform(
                indices,
                lambda b, i: ratio_table[get(indices, i - 1) * len(ALPHABET) + b],
            )
            return aggregate(array_compact(ratios), lit(0.0), lambda acc, x: acc + x)

        return frames.evaluate_once(char_indices, sum_log_ratios)


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to the strings in `value`, labelled by `is_random`.

    Nulls and characters outside the alphabet are skipped. Only bigram counts are collected to the
    driver. If a label has no samples, its chain is uniform over character classes.
    """
    bigrams = regexp_extract_all("value", lit(f"(?=({ALPHABET_PATTERN}{{2}}))"))
    bigrams_df = samples.select("is_random", explode(bigrams).alias("pair"))
    counts = bigrams_df.groupBy("is_random", "pair").count().collect()
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(
            Counter(
                {bigram: n for is_random, bigram, n in counts if is_random is label}
            )
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(a - b for a, b in zip(random_log_probs, ordinary_log_probs))
    )


def _log_probabilities(bigram_counts: Counter) -> list[float]:
    char_to_class = {
        char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
    }
    context_counts = Counter()
    class_transitions = Counter(
        {(a, b): 1 for a in _CHARACTER_CLASSES for b in _CHARACTER_CLASSES}
    )
    for (a, b), count in bigram_counts.items():
        context_counts[a] += count
        class_transitions[char_to_class[a], char_to_class[b]] += count
    log_probs = []
    for a in ALPHABET:
        class_total = sum(
            class_transitions[char_to_class[a], char_class]
            for char_class in _CHARACTER_CLASSES
        )
        for b in ALPHABET:
            class_prob = (
                class_transitions[char_to_class[a], char_to_class[b]]
                / class_total
                / len(char_to_class[b])
            )
            bigram_prob = (bigram_counts[a + b] + class_prob) / (context_counts[a] + 1)
            log_probs.append(
                math.log(_CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * bigram_prob)
            )
    return log_probs


def build_training_samples(
    docs: DataFrame,
    num_sample_docs: int = 200,
    num_synthetic: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build labelled training samples for a corpus that has none.

    Random samples are `num_synthetic` digests in common key encodings. Ordinary samples are
    identifiers in common naming styles: `num_synthetic` built from common programming words, and
    the rest from lowercase words in `num_sample_docs` documents, sampled by a hash of their id.
    """
    texts_df = frames.pack_columns(
        docs, id=frames.quoted_col(id_column), text=frames.quoted_col(text_column)
    )
    sampled_ids_df = broadcast(
        texts_df.select("id").orderBy(xxhash64("id")).limit(num_sample_docs)
    )
    trigrams = regexp_extract_all("text", lit(r"(?<!\S)[a-z]+ [a-z]+ [a-z]+(?!\S)"), 0)
    corpus_phrases_df = texts_df.join(sampled_ids_df, "id", "left_semi").select(
        explode(trigrams).alias("words")
    )
    seeds_df = docs.sparkSession.range(num_synthetic, numPartitions=1)
    sampled_words = (
        _choose_by_hash(lit(_IDENTIFIER_WORDS), col("id"), lit(i)) for i in range(3)
    )
    phrases_df = corpus_phrases_df.union(
        seeds_df.select(concat_ws(" ", *sampled_words))
    )
    ordinary_df = phrases_df.select(_generate_identifier(col("words")), lit(False))
    random_df = seeds_df.select(_generate_random_key(col("id")), lit(True))
    return ordinary_df.union(random_df).toDF("value", "is_random")


def _choose_by_hash(options: Column, *seeds: Column) -> Column:
    return get(options, pmod(F.hash(*seeds), size(options)))


def _generate_identifier(words: Column) -> Column:
    hash_digits = pmod(xxhash64(words), lit(10**8)).cast("string")
    styles = array(
        replace(words, lit(" ")),
        replace(initcap(words), lit(" ")),
        replace(upper(words), lit(" ")),
        translate(words, " ", "_"),
        translate(upper(words), " ", "_"),
        translate(words, " ", "/"),
        concat_ws("-", translate(words, " ", "-"), hash_digits),
        replace(
            words,
            lit(" "),
            repeat(_choose_by_hash(lit(list(_SYMBOLS)), hash_digits), 4),
        ),
    )
    return _choose_by_hash(styles, words)


def _generate_random_key(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )
    return _choose_by_hash(encodings, seed)
