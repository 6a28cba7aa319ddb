import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from offerloom.llm.queries import word_piece_counts
from offerloom.llm.token_counts import (
    Vocabulary,
    build_automaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import documents, read_sample_rows, words
from tests.support import collect_as_map, sorted_tuples

VOCABULARIES = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


def reference_greedy_token_count(vocabulary, word):
    count = 0
    while word:
        prefix_matches = [
            piece for piece in vocabulary[bool(count)] if word.startswith(piece)
        ]
        if not prefix_matches:
            return 0
        word, count = word[max(map(len, prefix_matches)) :], count + 1
    return count


@settings(deadline=None, database=None, max_examples=500)
@given(VOCABULARIES, VOCABULARIES, st.data())
def test_automaton_matches_greedy_reference(initial, continuing, data):
    vocabulary = Vocabulary(initial | {b"a"}, continuing | {b"a", b"b"})
    word = b"".join(
        data.draw(
            st.lists(
                st.sampled_from(sorted(initial | continuing | {b"a", b"c"})), min_size=1
            )
        )
    )
    assert build_automaton(vocabulary).pieces(word) == reference_greedy_token_count(
        vocabulary, word
    )


def test_sample_counts_match_wordpiece_tokenizer(spark, sample):
    initial, continuing = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    pieces = [piece.decode("latin-1") for piece in initial] + [
        "☃" + piece.decode("latin-1") for piece in continuing
    ]
    model = WordPiece(
        {piece: n for n, piece in enumerate(pieces)}, continuing_subword_prefix="☃"
    )
    expected = {}
    for row in read_sample_rows(sample):
        doc_words = [word.encode().decode("latin-1") for word in words(row["text"])]
        expected[row["doc_id"]] = (
            len(doc_words),
            sum(len(model.tokenize(word)) for word in doc_words),
            0,
        )
    assert (
        collect_as_map(
            word_piece_counts(spark, sample),
            "doc_id",
            "n_words",
            "n_tokens",
            "n_unknown",
        )
        == expected
    )


def test_handles_edge_case_rows_and_out_of_vocabulary_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\né\n##b\n##c\n##cdy\n##dz\n", encoding="utf-8"
    )
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    rows = [
        (0, None),
        (1, " \n"),
        (2, "abcdz\tabcd  éb"),
        (3, "a" + "b" * 300_000),
        (4, "a a"),
        *[(None, "a")] * 2,
    ]
    expected = [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 3, 7, 1),
        (3, 1, 300_001, 0),
        (4, 1, 1, 1),
        *[(None, 1, 1, 0)] * 2,
    ]
    assert sorted_tuples(count_tokens(documents(spark, rows), vocabulary)) == expected
    assert (
        sorted_tuples(count_tokens(documents(spark, rows[:1]), vocabulary))
        == expected[:1]
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
