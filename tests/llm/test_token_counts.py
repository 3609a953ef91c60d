"""Test that the automaton's token counts match greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from perilbook.llm.inputs import PIECE_MODEL, tokenizer_file
from perilbook.llm.token_counts import PieceCounter, with_token_counts
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents

LETTERS = "abé"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.text(LETTERS, max_size=5), max_size=12),
    st.sets(st.text(LETTERS, min_size=1, max_size=5), max_size=20),
    st.lists(st.text(LETTERS, min_size=1, max_size=12), min_size=20),
)
def test_counts_match_greedy_reference(initial_pieces, continuation_pieces, words):
    counter = PieceCounter(initial_pieces, continuation_pieces)
    for word in words:
        assert counter.count(word.encode()) == plain.count_greedy_pieces(
            word, initial_pieces, continuation_pieces
        )


def test_edge_case_counts_match_wordpiece_tokenizer(spark, tmp_path):
    syllables = "ka lo mi ne ru sa ti vo be du fé kalo kalomi lom".split()
    pieces = [
        "[UNK]",
        "##.",
        "##i",
        *syllables,
        *(f"##{syllable}" for syllable in syllables),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )

    def compute_expected_counts(text):
        words = plain.WORD_PATTERN.findall(text or "")
        token_ids = [token.id for word in words for token in tokenizer.tokenize(word)]
        return len(words), len(token_ids), token_ids.count(0)

    counts_df = with_token_counts(
        documents(spark, EDGE_CASE_ROWS),
        PieceCounter.from_lines(tmp_path / "vocab.txt"),
    )
    assert_rows(
        counts_df.drop("text"),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_long_partial_matches_do_not_cause_backtracking():
    assert (
        PieceCounter(["a"], ["a", "a" * 5000 + "b"]).count(b"a" * 1_000_000)
        == 1_000_000
    )


def test_counts_with_sentencepiece_vocabulary():
    counter = PieceCounter.from_sentencepiece(tokenizer_file(PIECE_MODEL))
    assert [
        counter.count(word.encode()) for word in ("the", "the,", "2024", "\U0010fffd")
    ] == [1, 2, 5, 0]
