"""Rule-based quality filter built on how a public tokenizer reads a text.

Ordinary prose of one language yields much the same number of characters per
token, few tokens that hold only part of a character, and a token entropy that
depends on little but the text's length.  Tables torn out of pages, symbol
noise and shouted slogans fall outside those bands.  The bands are measured on
the corpus itself: per language for characters per token and partial
characters, per language and length class for entropy.  A language with too few
texts to measure gets the wider band of its script, which the same tokenizer
gives for one passage in several languages.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import map_documents, stored

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The split pattern the rank files were made with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
              "n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, "
              "partial_share double, token_entropy double, script string")

# First code points of scripts, each up to the next.  Symbols and digits count as
# Latin; a script named "" has no band.
_SCRIPTS = ((0x21, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, ""), (0x590, "Hebrew"), (0x600, "Arabic"),
            (0x700, ""), (0x900, "Devanagari"), (0x980, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"),
            (0x2C00, ""), (0xAC00, "Hangul"), (0xD7B0, ""))
_SCRIPT_STARTS = np.array([start for start, _ in _SCRIPTS], np.uint32)

# Article 1 of the Universal Declaration of Human Rights.
REFERENCE_TEXTS = (
    ("Latin", "All human beings are born free and equal in dignity and rights. They are endowed with reason and "
              "conscience and should act towards one another in a spirit of brotherhood."),
    ("Latin", "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem "
              "i sumieniem i powinni postępować wobec innych w duchu braterstwa."),
    ("Latin", "Všichni lidé rodí se svobodní a sobě rovní co do důstojnosti a práv. Jsou nadáni rozumem a svědomím a "
              "mají spolu jednat v duchu bratrství."),
    ("Latin", "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền. Mọi con người đều được tạo "
              "hoá ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu."),
    ("Greek", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με "
              "λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης."),
    ("Cyrillic", "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью "
                 "и должны поступать в отношении друг друга в духе братства."),
    ("Cyrillic", "Всі люди народжуються вільними і рівними у своїй гідності та правах. Вони наділені розумом і совістю і "
                 "повинні діяти у відношенні один до одного в дусі братерства."),
    ("Hebrew", "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג "
               "איש ברעהו ברוח של אחווה."),
    ("Arabic", "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح "
               "الإخاء."),
    ("Devanagari", "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और "
                   "अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।"),
    ("Hangul", "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 "
               "서로 형제애의 정신으로 행동하여야 한다."),
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the filter.  The ranges are multiples of the median of the
    document's group; ``partial_excess`` is added to that median.  The script
    limits widen the range of a script's reference texts in the same way."""

    min_words: int = 50
    max_repeat_pct: int = 50
    chars_per_token: tuple[float, float] = (0.88, 1.4)
    entropy: tuple[float, float] = (0.93, 1.3)
    partial_excess: float = 0.1
    min_group: int = 30
    script_chars_per_token: tuple[float, float] = (0.7, 1.6)
    script_partial_excess: float = 0.2


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer of a rank file, and which ids are no whole characters."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        try:
            token.decode()
        except UnicodeDecodeError:
            partial[rank] = True
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    return encoding, partial


def _pieces(text: str, size: int = 200_000) -> Iterator[str]:
    """Cut a long text before spaces that follow a word, where no token
    crosses, so that the tokenizer never holds all of it."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def fertility(text: str, vocabulary: str) -> tuple[int, float, float, float]:
    """Token count, characters per token, share of tokens that are no whole
    characters, and Shannon entropy of the tokens in bits."""
    encoding, partial = _tokenizer(vocabulary)
    tokens = np.concatenate([np.asarray(encoding.encode_ordinary(p), np.int64)
                             for p in _pieces(text)])
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    counts = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return (len(tokens), len(text) / len(tokens), float(partial[tokens].mean()),
            float(-(counts * np.log2(counts)).sum()))


def main_script(text: str) -> str:
    """The script that most characters of ``text`` belong to."""
    count = np.zeros(len(_SCRIPTS) + 1, np.int64)
    for piece in _pieces(text):
        points = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        count += np.bincount(np.searchsorted(_SCRIPT_STARTS, points, "right"), minlength=len(count))
    totals: dict[str, int] = {}
    for (_, script), n in zip(_SCRIPTS, count[1:]):
        totals[script] = totals.get(script, 0) + int(n)
    return max(totals, key=totals.get)


def repeated_trigram_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, range(n)), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= repeated
    return int(covered.sum())


def text_statistics(text: str | None, vocabulary: str) -> tuple:
    """The statistics of one text, in the order of ``STATISTICS``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    return (len(words), len(data.translate(None, WHITE_SPACE).decode()),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_trigram_words(words), *fertility(text, vocabulary))


def document_statistics(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row of ``STATISTICS`` per document."""
    def rows_of(doc_id, lang, text):
        yield doc_id, lang, *text_statistics(text, vocabulary), main_script(text or "")
    return map_documents(docs, ["doc_id", "lang", "text"], STATISTICS, rows_of)


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 1000)


def _within(column: str, usual: str, limits: tuple[float, float]) -> Column:
    return F.col(column).between(F.col(usual) * limits[0], F.col(usual) * limits[1])


def quality_verdicts(docs: DataFrame, vocabulary: str | None = None,
                     rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics of every document with ``base_failed`` (too short, or mostly
    repeated word windows) and ``kept``.

    ``docs`` needs doc_id, lang and text; other columns are ignored.  A null
    text counts as empty, and every row gets a verdict of its own.  A null
    language forms a group of its own.  A language with fewer than
    ``min_group`` different texts has no usual values: the band of the text's
    script applies, or the base rules alone where the script has none.  A
    length class with too few texts takes the entropy of the next shorter one of
    its language as a lower limit, since longer texts have more.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    base_failed = ((F.col("n_words") < rules.min_words)
                   | (100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words")))
    measured = stored(document_statistics(docs, vocabulary)
                      .withColumn("base_failed", base_failed)
                      .withColumn("length_class", F.floor(2 * F.log2(F.greatest("n_tokens", F.lit(1))))),
                      "quality")
    # Copies of one text count once, so that no large group of them sets a band.
    sound = (measured.where(~F.col("base_failed"))
             .select("lang", "length_class", "n_tokens", "chars_per_token", "partial_share",
                     "token_entropy").distinct())

    def usual(keys: list[str], prefix: str, columns: list[str]) -> DataFrame:
        medians = [_median(c).alias(f"{prefix}_{c}") for c in columns]
        return (sound.groupBy(*[F.col(k).alias(f"{prefix}_{k}") for k in keys]).agg(F.count("*").alias("_n"), *medians)
                .where(F.col("_n") >= rules.min_group).drop("_n"))

    ratios = usual(["lang"], "usual", ["chars_per_token", "partial_share"])
    entropies = (usual(["lang", "length_class"], "usual", ["token_entropy"]).groupBy(F.col("usual_lang").alias("entropy_lang"))
                 .agg(F.collect_list(F.struct("usual_length_class", "usual_token_entropy")).alias("classes")))
    references = docs.sparkSession.createDataFrame(
        [(k, script, text) for k, (script, text) in enumerate(REFERENCE_TEXTS)], "doc_id long, lang string, text string")
    scripts = document_statistics(references, vocabulary).groupBy(F.col("lang").alias("band_script")).agg(
        F.min("chars_per_token").alias("lowest"), F.max("chars_per_token").alias("highest"),
        F.max("partial_share").alias("most_partial"))
    shorter = F.array_max(F.filter("classes", lambda c: c["usual_length_class"] <= F.col("length_class")))
    # One row per language or script: far below any broadcast limit.
    found = (measured.join(F.broadcast(ratios), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
             .join(F.broadcast(entropies), F.col("lang").eqNullSafe(F.col("entropy_lang")), "left")
             .join(F.broadcast(scripts), F.col("script") == F.col("band_script"), "left")
             .withColumn("shorter", shorter).withColumn("usual_token_entropy", F.col("shorter.usual_token_entropy")))
    in_own_band = (_within("chars_per_token", "usual_chars_per_token", rules.chars_per_token)
                   & (F.col("partial_share") <= F.col("usual_partial_share") + rules.partial_excess))
    in_script_band = (F.col("chars_per_token").between(F.col("lowest") * rules.script_chars_per_token[0],
                                                       F.col("highest") * rules.script_chars_per_token[1])
                      & (F.col("partial_share") <= F.col("most_partial") + rules.script_partial_excess))
    usual_entropy = F.when(F.col("shorter.usual_length_class") == F.col("length_class"),
                           _within("token_entropy", "usual_token_entropy", rules.entropy)).otherwise(
        F.col("token_entropy") >= F.col("usual_token_entropy") * rules.entropy[0])
    in_band = F.coalesce(in_own_band, in_script_band, F.lit(True)) & F.coalesce(usual_entropy, F.lit(True))
    return (found.withColumn("kept", ~F.col("base_failed") & in_band)
            .select(*measured.drop("length_class", "script").columns, "usual_chars_per_token",
                    "usual_partial_share", "usual_token_entropy", "kept"))
