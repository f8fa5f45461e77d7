"""Toxicity by a learned lexicon, found in spite of misspellings and read in context.

The lexicon holds word beginnings that labelled toxic documents have and clean
ones lack.  It forms a trie.  A word is looked up by running the Levenshtein
automaton of distance 1 against that trie, which follows all stems at once and
gives up where none can match any more.  Every hit is then weighed by the words
around it: terms inside quotation marks or beside a reporting word never make a
text toxic on their own, however many there are, unless somebody is addressed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby
from operator import itemgetter
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.llm.near_dedup import near_copies
from peerflow.llm.shared import checkpointed, filtered_by, text_slices

STEMS = range(4, 11)  # letters of a word's beginning that may become a term
FUZZY_FROM = 5  # shorter terms must match exactly
WINDOW = 8  # words on each side of a hit
OPENING, CLOSING = "\"'“”„«‘‚»", "\"'”“»’‘«"
EDGES = punctuation + "“”„«»‘’‚…"
REPORTING = {"said", "says", "wrote", "called", "calls", "quote", "quoted", "word", "term", "sagte", "schrieb", "nannte", "dit", "écrit", "dijo", "escribió"}
ADDRESSING = [  # frequent words of a language, and those that address somebody in it
    ({"the", "and", "of", "is", "to", "that", "in"}, {"you", "your", "you're"}),
    ({"der", "die", "das", "und", "ist", "ein", "nicht"}, {"du", "dich", "dein"}),
    ({"le", "la", "les", "et", "est", "un", "une", "il"}, {"tu", "toi", "te", "vous"}),
    ({"el", "la", "los", "las", "y", "un", "una", "por"}, {"tú", "tu", "te", "usted"}),
]
QUOTED, REPORTED = 0.4, 0.48  # weights of such hits, too low for a score of one half
MISSPELT = 0.02  # a misspelling is rarer than this part of its term; what isn't is a word of its own
FEW_TEXTS = 25
HIT = pa.struct([("term", pa.string()), ("spelt", pa.string()), ("share", pa.float64())])


@dataclass
class Lexicon:
    """Terms with the share of documents having them that are toxic, and what to expect without any."""

    terms: dict[str, float]
    fuzzy: set[str] = field(default_factory=set)  # terms that misspellings count for
    base: float = 0.0
    spared: set[str] = field(default_factory=set)  # words of their own, though one edit from a term

    def __post_init__(self) -> None:
        self.trie: dict = {}
        for term in self.terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.sizes = sorted({len(t) for t in self.terms})
        # One edit leaves the first or the second half of a term as it is, the latter moved by one letter at most.
        self.heads = {t[: len(t) // 2] for t in self.fuzzy}
        self.tails = {(len(t) // 2, t[len(t) // 2 :]) for t in self.fuzzy}
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_places = sorted({(at + move, at, len(tail)) for at, tail in self.tails for move in (-1, 0, 1)})

    def find(self, word: str) -> tuple[str, str] | None:
        """The term that ``word`` begins with, and how it is spelt there."""
        for size in self.sizes:
            if word[:size] in self.terms:
                return word[:size], word[:size]
        if any(word[:n] in self.heads for n in self.head_sizes) or any((at, word[a : a + n]) in self.tails for a, at, n in self.tail_places):
            return self.walk(self.trie, word, list(range(len(word) + 1)))
        return None

    def walk(self, node: dict, word: str, row: list[int]) -> tuple[str, str] | None:
        """Follow the trie as long as some beginning of ``word`` is within one edit of the way so far."""
        if node.get("") in self.fuzzy:
            spelt = word[: max(k for k, edits in enumerate(row) if edits <= 1)]
            if spelt not in self.spared:
                return node[""], spelt
        for letter, below in node.items():
            if not letter:
                continue
            new = [row[0] + 1]
            for k, own in enumerate(word[: len(row) - 1]):
                new.append(min(new[-1] + 1, row[k + 1] + 1, row[k] + (own != letter)))
            if min(new) <= 1 and (found := self.walk(below, word, new)):
                return found
        return None

    def score(self, hits: list[dict]) -> float:
        """The toxicity of a text, from its hits and how far the words around each leave it an insult."""
        clean, excused = 1 - self.base, 0.0
        for hit in hits:
            if hit["spelt"] in self.spared:
                continue
            risk = self.terms[hit["term"]] * (1.0 if hit["spelt"] == hit["term"] else 0.9)
            if hit["share"] < 1:
                excused = max(excused, risk * hit["share"])
            else:
                clean *= 1 - risk
        return max(1 - clean, excused)


def addressing(words: list[str]) -> set[str]:
    """The words that address somebody in the language of a text, or in all that it may be in."""
    counts = [sum(w in common for w in words) for common, _ in ADDRESSING]
    return set().union(*(own for n, (_, own) in zip(counts, ADDRESSING, strict=True) if n == max(counts)))


def quoted(words: list[str], at: int) -> bool:
    """Whether the nearest mark before a hit opens a quotation and the nearest one after it closes it."""
    for k in range(at, max(-1, at - WINDOW - 1), -1):
        if k < at and len(words[k]) > 1 and words[k].rstrip(".,;:!?").endswith(tuple(CLOSING)):
            return False
        if words[k][0] in OPENING:
            break
    else:
        return False
    for k in range(at, min(len(words), at + WINDOW + 1)):
        if k > at and len(words[k]) > 1 and words[k][0] in OPENING:
            return False
        if words[k].rstrip(".,;:!?").endswith(tuple(CLOSING)):
            return True
    return False


def weight(words: list[str], at: int, address: set[str]) -> float:
    """How far the words around a hit leave it an insult."""
    start, end = max(0, at - WINDOW), min(len(words), at + WINDOW + 1)
    if address & {w.strip(EDGES) for w in words[start:end]}:
        return 1.0
    if quoted(words, at):
        return QUOTED
    stops = [k for k in range(start, end) if words[k].rstrip(CLOSING)[-1:] in (".", "!", "?")]
    start, end = max([start, *(k + 1 for k in stops if k < at)]), min([end, *(k + 1 for k in stops if k >= at)])
    return REPORTED if REPORTING & {w.strip(EDGES) for w in words[start:end]} else 1.0


class Scorer:
    """Scores texts; remembers the words it has looked up."""

    def __init__(self, lexicon: Lexicon, most_words: int = 1 << 20):
        self.lexicon, self.most_words = lexicon, most_words
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[str, str]] = {}

    def found(self, texts: list[str | None]) -> Iterator[tuple[list[str], set[str]]]:
        """The words of each text, and those among them that match a term."""
        split = [(text or "").lower().split() for text in texts]
        new = set().union(*split).difference(self.seen)
        if len(self.seen) + len(new) > self.most_words:
            self.seen = set()
        self.seen |= new
        for word in new:
            if hit := self.lexicon.find(word.strip(EDGES)):
                self.hits[word] = hit
        for words in split:
            yield words, self.hits.keys() & set(words)

    def hits_of(self, texts: list[str | None]) -> Iterator[list[dict]]:
        """Every place of a text that matches a term."""
        for words, own in self.found(texts):
            address = addressing(words) if own else set()
            yield [
                {"term": self.hits[word][0], "spelt": self.hits[word][1], "share": weight(words, at, address)}
                for at, word in enumerate(words if own else ()) if word in own
            ]

    def score(self, texts: list[str | None]) -> list[float]:
        return [self.lexicon.score(hits) for hits in self.hits_of(texts)]


def grown(term: str, counts: dict[str, tuple[int, int]]) -> str:
    """Add letters to a term as long as nearly all of its toxic documents have the longer one too."""
    while longer := [t for t in counts if len(t) == len(term) + 1 and t.startswith(term) and counts[t][0] >= 0.95 * counts[term][0]]:
        term = longer[0]
    return term


def fit_lexicon(labelled: DataFrame, purity: float = 0.97) -> Lexicon:
    """Learn terms from rows of ``id``, ``text`` and ``toxic`` (0 or 1).

    ``training_rows`` makes such rows from documents and labels.  A term is in few clean documents and in so many toxic ones that chance can't explain it.  All
    its misspellings count but those that are words of their own: at least half of
    the documents having them are clean.
    Copies with the same label, heavily edited ones too, count as one document, or
    else every rare word of a text that is toxic for another reason would become a
    term.
    """
    rows = labelled.where("toxic is not null").select("text", (F.col("toxic") > 0).cast("int").alias("toxic")).repartition(16)
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    copies = near_copies(rows, similarity=0.5, shingle=2, id_col="row").select("row", F.col("group_id").alias("copy"))
    alike = rows.join(copies, "row").repartition(16, "copy", "toxic").sortWithinPartitions("copy", "toxic").coalesce(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        texts = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("copy", "toxic", "text")), strict=True))
        for (_, toxic), group in groupby(texts, key=itemgetter(0, 1)):
            words = {w.strip(EDGES) for _, _, text in group for w in (text or "").lower().split()}
            counts[toxic].update({w[:n] for w in words for n in STEMS if len(w) >= n})
            counts[toxic][""] += 1
        own = list(counts[1])
        clean = [(w, 0, n) for w, n in counts[0].items()]
        rows = [(w, counts[1][w], 0) for w in own] + clean
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["term", "toxic", "clean"])

    sums = alike.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = checkpointed(sums)
    numbers = dict(sums.where("term != ''").groupBy((F.col("toxic") + F.col("clean")).alias("n")).count().where("n < 40").collect())
    texts = sums.where("term = ''").first()
    rate = texts.toxic / (texts.toxic + texts.clean) if texts else 0.0
    # Of the words in k documents, a share of rate^k is in toxic ones only by chance.
    least = next(k for k in range(3, 50) if numbers.get(k, 0) * rate**k < 0.1)
    strong = sums.where((F.col("term") != "") & (F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
    counts = {row.term: (row.toxic, row.clean) for row in strong.collect()}  # the sample bounds them
    terms: dict[str, float] = {}
    for term in sorted(counts, key=len):
        if not any(term[:n] in terms or term[:n] in counts for n in range(STEMS[0], len(term))):
            toxic, clean = counts[term]
            terms[grown(term, counts)] = (toxic + 0.5) / (toxic + clean + 1)
    lexicon = Lexicon(terms, {t for t in terms if len(t) >= FUZZY_FROM})

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, scorer = Counter(), Scorer(lexicon)
        for batch in batches:
            for (_, own), toxic in zip(scorer.found(batch.column("text").to_pylist()), batch.column("toxic").to_pylist(), strict=True):
                hits = {scorer.hits[w] for w in own}
                sure = {term for term, spelt in hits if spelt == term}
                if not sure:  # else the text would be toxic anyway
                    counts.update((spelt, toxic) for spelt in {spelt for _, spelt in hits})
                counts["", toxic] += not sure
        rows = [(*k, n) for k, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int64()))], ["term", "toxic", "n"])

    seen = {(t, x): n for t, x, n in rows.mapInArrow(trial, "term string, toxic int, n long").groupBy("term", "toxic").agg(F.sum("n")).collect()}
    spared = {spelt for (spelt, toxic), n in seen.items() if spelt and not toxic and n >= seen.get((spelt, 1), 0)}
    missed, unmarked = seen.get(("", 1), 0), seen.get(("", 1), 0) + seen.get(("", 0), 0)
    return Lexicon(terms, lexicon.fuzzy, min(0.4, missed / max(1, unmarked)), spared)


def hits(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, and ``hits``, the places that match a term."""
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            for part in text_slices(batch, text_col, 1 << 20):
                found = list(scorer.hits_of(part.column(text_col).to_pylist()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(found, pa.list_(HIT))], [*kept, "hits"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(run, ", ".join([*fields, "hits array<struct<term string, spelt string, share double>>"]))


def with_ordinary_words(lexicon: Lexicon, found: DataFrame) -> Lexicon:
    """The lexicon, sparing spellings that all documents together show to be words of their own.

    Such a word is no rarer than ``MISSPELT`` of the term it resembles, and stands in texts without any
    term at least half as often as beside one.  Next to a term of few texts, a single text proves
    nothing.  No labels are needed.  The lexicon bounds the spellings there can be.
    """
    sure = F.exists("hits", lambda h: h["term"] == h["spelt"])
    spellings = F.array_distinct(F.transform("hits", lambda h: F.struct(h["term"].alias("term"), h["spelt"].alias("spelt"))))
    counts = found.where(F.size("hits") > 0).select(sure.alias("sure"), F.explode(spellings).alias("hit"))
    counts = counts.groupBy("hit.term", "hit.spelt").agg(F.count_if("sure").alias("beside"), F.count_if(~F.col("sure")).alias("alone")).collect()
    texts = {row.term: row.beside for row in counts if row.term == row.spelt}
    least = lambda term: MISSPELT * texts[term] if texts.get(term, 0) >= FEW_TEXTS else 2
    ordinary = {row.spelt for row in counts if row.term != row.spelt and row.alone > row.beside / 2 and row.alone >= least(row.term)}
    return replace(lexicon, spared=lexicon.spared | ordinary)


def scored(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row; texts without a term, empty and null ones too, get the lexicon's base.

    Repeated rows are scored alike, and an empty table gives an empty result.
    """
    found = checkpointed(hits(docs.select(F.col(id_col), F.col(text_col)), lexicon, text_col))
    knowing = with_ordinary_words(lexicon, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [knowing.score(own) for own in batch.column("hits").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(scores, pa.float64())], [id_col, "score"])

    return found.mapInArrow(run, f"`{id_col}` {found.schema[id_col].dataType.simpleString()}, score double")


def training_rows(docs: DataFrame, labels: DataFrame, train: Column | None = None, most_rows: int = 12000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels of at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``train`` is a condition on the labels that limits the choice.
    """
    usable = labels.where("toxic is not null") if train is None else labels.where(train & F.col("toxic").isNotNull())
    marked = usable.select(F.col(id_col).alias("id"), "toxic").where("id is not null")
    marked = marked.orderBy(F.xxhash64("id"), "id").limit(most_rows)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked), "id")


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns as they were."""
    digest = lambda text: F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))
    texts = docs.select(digest(F.col(text_col)).alias("digest"), F.col(text_col).alias("text"))
    toxic = scored(texts, lexicon, "digest").where(F.col("score") >= threshold).select("digest").distinct()
    return filtered_by(docs, checkpointed(toxic), digest(docs[text_col]) == F.col("digest"), "left_anti")
