"""Count greedy WordPiece tokens in time linear in the text length.

The vocabulary is stored in a trie. When a node has no edge for the next byte, its failure link points to
the suffix that remains after popping the longest matching pieces, and the number of popped pieces is
stored with the link. Each byte is read once and no pieces are materialized (Song et al., "Fast WordPiece
Tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from perilbook.llm.columns import utf8_bytes, with_struct_fields
from perilbook.llm.frames import chunked_udf_column

_CONTINUING, _BEGINNING = 0, 1
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceCounter:
    """A token-counting automaton built from word-initial and continuation pieces.

    An empty initial piece represents a standalone word boundary marker, which any continuation piece may follow.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_BEGINNING, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUING, piece) for piece in continuation_pieces if piece
        }
        self._links = [
            _CONTINUING if node in terminal_nodes else None
            for node in range(len(self._edges))
        ]
        self._popped = [int(node in terminal_nodes) for node in range(len(self._edges))]
        self._link_inner_nodes()

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceCounter":
        """Build a counter from a SentencePiece model, excluding special pieces."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        initial_pieces = [
            piece[1:] for piece in pieces if piece.startswith(_WORD_BOUNDARY_MARKER)
        ]
        return cls(
            initial_pieces,
            [piece for piece in pieces if not piece.startswith(_WORD_BOUNDARY_MARKER)],
        )

    @classmethod
    def from_lines(cls, path: str) -> "PieceCounter":
        """Build a counter from a vocabulary file with one piece per line, where ``##`` marks continuations."""
        pieces = Path(path).read_text(encoding="utf-8").split()
        continuation_pieces = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")],
            continuation_pieces,
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy longest-match tokenization fails."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, num_pieces = _BEGINNING, 0
        for byte in word:
            while byte not in edges[node]:
                num_pieces += pop_counts[node]
                node = failure_links[node]
                if node is None:
                    return 0
            node = edges[node][byte]
        while node != _CONTINUING:
            num_pieces += pop_counts[node]
            node = failure_links[node]
            if node is None:
                return 0
        return num_pieces

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link_inner_nodes(self) -> None:
        """Compute each non-terminal node's failure link from its parent's, in breadth-first order."""
        queue = deque([_CONTINUING, _BEGINNING])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                queue.append(node)
                if self._links[node] is not None:
                    continue
                fallback = self._links[parent]
                pop_count = self._popped[parent]
                while fallback is not None and byte not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._links[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback is not None:
                    self._links[node], self._popped[node] = (
                        self._edges[fallback][byte],
                        pop_count,
                    )


def with_token_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown_words`` columns.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts
    as one unknown token. Null or empty text gives counts of 0. Rows are processed independently, without
    a shuffle, so null ids, duplicate rows and empty DataFrames need no special handling.
    """

    def count_tokens(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        words_per_text = [text.split() for text in texts]
        counts_by_word = {
            word: counter.count(word) for word in set().union(*words_per_text)
        }
        for words in words_per_text:
            piece_counts = [counts_by_word[word] for word in words]
            num_unknown = piece_counts.count(0)
            yield len(words), sum(piece_counts) + num_unknown, num_unknown

    schema = "n_words bigint, n_tokens bigint, n_unknown_words bigint"
    return with_struct_fields(
        docs, chunked_udf_column(count_tokens, schema, utf8_bytes())
    )
