"""Count the tokens of documents under a unigram vocabulary, without writing any tokens.

A word's tokens are the split into pieces with the highest sum of scores. The best score up to a place in
a word depends only on the letters before it, so words with a common beginning share it. Each batch puts
its distinct words into a trie and computes scores once for each node on the way down; the end of a word
stores its token count. Walking the words in sorted order visits the trie depth first, and only the path
to the current word is kept.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"


def load_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model with unigram scores.

    The model lists pieces by falling frequency. A piece's score is the logarithm of its share under Zipf's
    law, by which frequency falls as 1 / rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    known.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(known))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(known)}


class UnigramCounter:
    """Token counts of words. A character outside the vocabulary is one token for each of its bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=0)
        self.unknown = min(pieces.values(), default=0.0) - 10

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """The number of tokens of each distinct word; of equally good splits the one with fewer tokens."""
        counts: dict[str, int] = {}
        path, scores, tokens = "", [0.0], [0]
        get, longest = self.pieces.get, self.longest
        for word in sorted(set(words)):
            text = WORD_START + word
            shared = len(os.path.commonprefix((path, text)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                best, fewest = scores[end - 1] + size * self.unknown, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(text[start:end])
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and tokens[start] + 1 < fewest:
                            best, fewest = score, tokens[start] + 1
                scores.append(best)
                tokens.append(fewest)
            path = text
            counts[word] = tokens[-1]
        return counts


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for each row of ``docs(doc_id, text)``.

    ``model`` is a sentencepiece model file on the driver, which Spark hands to the executors. Words are runs of
    characters other than white space. Null and empty texts have none. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(load_pieces(SparkFiles.get(name)))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words = [Counter((t.as_py() or "").split()) for t in part.column("text")]
                known = counter.count(w for own in words for w in own)
                totals = [sum(n * known[w] for w, n in own.items()) for own in words]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([own.total() for own in words], pa.int64()), pa.array(totals, pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
