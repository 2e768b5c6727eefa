"""Token counts under a unigram vocabulary, sharing work between words that begin alike.

The best split of a word into vocabulary pieces is found left to right: the
best score of a prefix is the best over its last piece of the score before that
piece plus the piece's own. These prefix scores depend on nothing that follows,
so the distinct words of a task are inserted in one trie and each shared prefix
is scored once. The node where a word ends stores how many pieces its best
split has.
"""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import DataFrame, SparkSession

from mediamart.llm.common import map_texts, table

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Trie nodes and words a task keeps before it starts afresh.
MAX_NODES = 800_000
#: Bytes of a text that are split into words at a time.
PART_BYTES = 1 << 18
#: Words with more bytes share no prefix worth keeping, and are scored outside the trie.
LONG_WORD = 1 << 14
_SPACE = re.compile(rb"\s")


class WordTrie(dict):
    """Maps a word (bytes) to its number of tokens; unseen words extend the trie."""

    def __init__(self, scores: dict[str, float], longest: int, byte_score: float) -> None:
        super().__init__()
        # Endings of pieces are listed too, so that a search for pieces stops where no longer one can follow.
        self.scores = {piece[at:]: -math.inf for piece in scores for at in range(1, len(piece))} | scores
        self.longest, self.byte_score = longest, byte_score
        self.clear_trie()

    def clear_trie(self) -> None:
        """Forget all words and prefixes."""
        self.clear()
        self.next: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        text = WORD_START + word.decode("utf-8", "replace")
        if len(word) > LONG_WORD:
            return self._count_once(text)
        path = [0]
        for end, letter in enumerate(text, 1):
            step = path[-1] << 21 | ord(letter)
            node = self.next.get(step)
            if node is None:
                node = self.next[step] = len(self.best)
                self._score(text[max(0, end - self.longest) : end], path)
            path.append(node)
        count = self[word] = self.tokens[path[-1]]
        return count

    def _score(self, tail: str, path: list[int]) -> None:
        """Append the best score of the prefix that ends in `tail`; `path` holds the nodes before it."""
        size = len(tail[-1].encode())
        best, tokens = self.best[path[-1]] + size * self.byte_score, self.tokens[path[-1]] + size
        for length in range(1, len(tail) + 1):
            piece = self.scores.get(tail[-length:])
            if piece is None:
                break
            before = path[-length]
            total = self.best[before] + piece
            if total > best or total == best and self.tokens[before] + 1 < tokens:
                best, tokens = total, self.tokens[before] + 1
        self.best.append(best)
        self.tokens.append(tokens)

    def _count_once(self, text: str) -> int:
        """Tokens of a long word, keeping only the prefix scores that a further piece can reach."""
        self.clear_trie()
        path = [0]
        for end in range(1, len(text) + 1):
            if len(path) > LONG_WORD + self.longest:
                self.best, self.tokens = self.best[-self.longest :], self.tokens[-self.longest :]
                path = list(range(len(self.best)))
            self._score(text[max(0, end - self.longest) : end], path)
            path.append(len(path))
        count = self.tokens[-1]
        self.clear_trie()
        return count

    def count(self, text: bytes) -> int:
        """Tokens of a whole text, which is split into words part by part."""
        total = at = 0
        while at < len(text):
            if len(self.best) + len(self) > MAX_NODES:
                self.clear_trie()
            space = _SPACE.search(text, at + PART_BYTES)
            end = space.start() if space else len(text)
            total += sum(map(self.__getitem__, text[at:end].split()))
            at = end
        return total


def vocabulary(model_file: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of a piece vocabulary's entries, and that of a byte outside it.

    The vocabulary lists its pieces by falling frequency, from which Zipf's law
    gives each piece's probability. Characters without a piece count one token
    per UTF-8 byte.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    total = math.log(sum(1 / (rank + 1) for rank in range(size)))
    pieces = (i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    order = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    scores = {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(order)}
    return scores, -math.log(size) - total - 1.0


def count_tokens(docs: DataFrame, scores: dict[str, float], byte_score: float) -> DataFrame:
    """All columns of `docs` but `text`, with `n_tokens` of the whole text.

    Words are split at ASCII white space and scored each on their own. Null,
    empty and blank texts have no tokens. Repeated rows each get their own
    result, and an empty table gives an empty one. An input column `n_tokens` is replaced.
    """
    longest = max(map(len, scores), default=1)

    def start():
        trie = WordTrie(scores, longest, byte_score)
        return lambda text: (trie.count(text),)

    return map_texts(docs, "text", {"n_tokens": "bigint"}, start)


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every document under a 32,000-piece vocabulary."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, root, "documents").select("doc_id", "text"), *vocabulary(file))
