"""Dictionary-based tokenization of unspaced Japanese text. The dictionary is a table and may be of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    left,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from tabloom.functions.arrays import bind
from tabloom.functions.text import DIGIT, HAN, HIRAGANA, KATAKANA, LATIN, matches
from tabloom.operators.joins import broadcast_if_small, lookup_join
from tabloom.operators.reshape import fields
from tabloom.sources.tables import small_table

# Particles, auxiliaries, formal nouns and demonstratives, which separate the content words of a sentence.
FUNCTION_WORDS = """
    は が を に へ と で の も や から まで より など だけ ほど ながら ので のに けれど けど かも ね よ
    て た だ です でした でしょう ます ました ません ない なかった たい らしい ようだ ようです そうだ
    する した して します しました される された いる います いました ある あります ありました なる なった なります
    こと もの ため とき ところ あと まま ころ ごろ これ それ あれ この その あの ここ そこ
""".split()
# Common words that cannot be mined from a kanji stem, because they have none or more than one.
COMMON_WORDS = """
    時々 まだ もう すぐ つい さっき とても かなり やや ずっと しばらく いい よい 明け方 日の出 日の入り
    くもり みぞれ あられ ひょう もや にわか雨
""".split()

# Single-kana particles that follow a noun. The object marker を is never part of a longer word.
CASE_PARTICLES = "はがにへとでのもや"

_PHRASE_PATTERN = f"[{HAN}{HIRAGANA}]+"
_SEGMENT_PATTERN = f"{_PHRASE_PATTERN}|{KATAKANA}+|{LATIN}+|{DIGIT}+"


def mine_dictionary(df: DataFrame, text_col: str, *, min_count: int = 2) -> DataFrame:
    """Return a single ``word`` column of the built-in words and the content words seen at least ``min_count`` times.

    A content word is a run of kanji with its trailing kana, or a run of three or more kana after a particle or on its
    own, with any trailing built-in words stripped. It may be of any length.
    """
    builtin_words = sorted(
        {*FUNCTION_WORDS, *COMMON_WORDS}, key=lambda word: (-len(word), word)
    )
    kana = f"[{HIRAGANA}&&[^を]]"
    particle = f"[{CASE_PARTICLES}]"
    suffix = f"(?:(?!を)(?:{'|'.join(builtin_words)}))*+(?!{kana})"
    content_kana = f"(?:(?!{suffix}){kana})"
    content_word = f"{HAN}++(?:(?={particle}{content_kana}{{3}})|{content_kana}*+)|{content_kana}{{3,}}+"
    skip_patterns = [
        *(word for word in builtin_words if len(word) > 1),
        f"(?<=[{HAN}{KATAKANA}{LATIN}{DIGIT}]){particle}",
    ]
    pattern = lit(f"{'|'.join(skip_patterns)}|({content_word})")
    counts = (
        df.select(explode(regexp_extract_all(text_col, pattern, 1)).alias("word"))
        .groupBy("word")
        .count()
    )
    mined_df = counts.filter(
        (col("count") >= min_count) & ~col("word").isin("", *builtin_words)
    ).select("word")
    return mined_df.union(
        small_table(df.sparkSession, [(word,) for word in builtin_words], "word string")
    )


def _consume_character(state: Column, position: Column) -> Column:
    """Append one character to the segmented text. ``left`` is the word's remaining length, or -1 in unknown text.

    A single-kana match may just be a syllable of an out-of-vocabulary word, so it is accepted only next to an anchor
    (``solid``): a kanji, a longer word, or the end of the phrase.
    """
    current = position["here"]
    inside_word = state["left"] > 0
    accept_match = (
        current["solid"]
        | state["after_solid"]
        | position["before_solid"]
        | (current["character"] == "を")
    )
    word_length = when(accept_match, current["word_length"]).otherwise(0)
    kanji_after_kana = current["is_kanji"] & ~state["after_kanji"]
    inside_unknown_word = (state["left"] < 0) & (word_length == 0) & ~kanji_after_kana
    separator = when(inside_word | inside_unknown_word, "").otherwise(" ")
    return fields(
        {
            "text": concat(state["text"], separator, current["character"]),
            "left": when(inside_word, state["left"]).otherwise(word_length) - 1,
            "after_kanji": current["is_kanji"],
            "after_solid": inside_word | current["solid"],
        }
    )


def _with_lookahead(positions: Column) -> Column:
    def add_lookahead(current: Column, index: Column) -> Column:
        return fields(
            {
                "here": current,
                "before_solid": coalesce(get(positions, index + 1)["solid"], lit(True)),
            }
        )

    return transform(positions, add_lookahead)


def _split_phrases(phrases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Insert spaces into each ``(phrase_id, piece)``: find the longest match per position, then scan left to right."""
    lengths = sorted(
        {1, *dictionary.agg(collect_set(F.length("word"))).first()[0]} - {0}
    )
    substrings = regexp_extract_all("piece", lit(f"(?=(.{{1,{lengths[-1]}}}))"), 1)
    candidates = (
        phrases.select("phrase_id", posexplode(substrings).alias("start", "ahead"))
        .withColumn(
            "length",
            explode(F.filter(lit(lengths), lambda length: length <= F.length("ahead"))),
        )
        .withColumns(
            {"character": left("ahead", lit(1)), "candidate": left("ahead", "length")}
        )
    )
    positions = (
        candidates.join(
            broadcast_if_small(dictionary), col("candidate") == col("word"), "left"
        )
        .groupBy("phrase_id", "start", "character")
        .agg(zeroifnull(F.max(F.length("word"))).alias("word_length"))
        # The lookahead regex also matches inside UTF-16 surrogate pairs, so drop those positions.
        .filter(col("character").rlike(_PHRASE_PATTERN))
        .withColumn("is_kanji", col("character").rlike(HAN))
        .withColumn("solid", col("is_kanji") | (col("word_length") > 1))
    )
    sorted_positions = sort_array(
        collect_list(struct("start", "character", "word_length", "is_kanji", "solid"))
    )
    initial_state = fields(
        {
            "text": lit(""),
            "left": lit(0),
            "after_kanji": lit(False),
            "after_solid": lit(False),
        }
    )
    segmented = ltrim(
        aggregate(
            bind(sorted_positions, _with_lookahead), initial_state, _consume_character
        )["text"]
    )
    return positions.groupBy("phrase_id").agg(segmented.alias("spaced"))


def split_words(
    df: DataFrame, row_id: str, text_col: str, dictionary: DataFrame
) -> DataFrame:
    """Tokenize ``text_col`` into a ``words`` array, returning one row per unique ``row_id``. Null text gives null.

    Runs of kanji and hiragana are split by greedy longest match from the left, and unmatched text between known
    words is kept together. Runs of katakana, Latin letters or digits are single tokens. Phrases are deduplicated so
    that each is split only once. ``dictionary`` is a materialized table with a ``word`` column.
    """
    segments = df.select(
        row_id,
        col(text_col).isNotNull().alias("has_text"),
        posexplode_outer(matches(col(text_col), _SEGMENT_PATTERN)).alias(
            "place", "piece"
        ),
    ).withColumn("phrase_id", unhex(sha2("piece", 256)))
    phrases = (
        segments.filter(col("piece").rlike(_PHRASE_PATTERN))
        .select("phrase_id", "piece")
        .distinct()
    )
    segments = lookup_join(
        segments, _split_phrases(phrases, dictionary.select("word")), ["phrase_id"]
    )

    sorted_segments = sort_array(
        collect_list(struct("place", coalesce("spaced", "piece").alias("words")))
    )
    words = when(
        col("has_text"), matches(array_join(sorted_segments["words"], " "), "[^ ]+")
    )
    return (
        segments.groupBy(row_id, "has_text").agg(words.alias("words")).drop("has_text")
    )
