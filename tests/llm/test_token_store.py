"""Test lossless round trips through directly addressable codes and token store files."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tallyhouse.llm.addressable_codes import (
    WORD_DTYPE,
    DirectlyAddressableCodes,
    choose_widths,
    encode,
)
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tallyhouse.session import create_local_df, session_settings
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def encode_token_ids(values) -> DirectlyAddressableCodes:
    return DirectlyAddressableCodes(
        np.frombuffer(encode(np.array(values, TOKEN_ID_DTYPE)), WORD_DTYPE)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=200,
    )
)
def test_values_round_trip_with_sequential_and_random_access(values):
    codes = encode_token_ids(values)
    assert codes.decode().tolist() == values
    assert codes.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_skewed_ids_use_multiple_levels_with_correct_ranks_across_blocks():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000).astype(
        TOKEN_ID_DTYPE
    )
    assert len(choose_widths(values)) > 2
    assert len(encode(values)) < 1.1 * len(values)
    assert (encode_token_ids(values).at(np.arange(len(values))) == values).all()
    with pytest.raises(IndexError):
        encode_token_ids(values).at([len(values)])


def test_store_contains_all_rows_in_doc_id_order(spark, vocabulary, ids_of, tmp_path):
    rows = [*make_edge_case_rows(), *[(n * 7 % 50, prose(n, n)) for n in range(50)]]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        store = TokenStore.write(
            documents(spark, rows), vocabulary, str(tmp_path / "a store")
        )
    assert store.segments().count() > 3

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids_per_doc = [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in stored_rows
    ]
    actual = Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(stored_rows, ids_per_doc)
    )
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, ids_per_doc))
    )

    stream = sum(ids_per_doc, [])
    valid_positions = [0, 0, *range(1, len(stream), 997), len(stream) - 1]
    positions_df = create_local_df(
        spark, [[n] for n in [None, -1, *valid_positions, len(stream)]], "position long"
    )
    expected = [
        (None, None),
        (-1, None),
        *[(n, stream[n]) for n in valid_positions],
        (len(stream), None),
    ]
    assert collect_sorted_rows(store.tokens_at(positions_df)) == expected


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    assert (
        TokenStore.write(documents(spark, []), vocabulary, str(tmp_path))
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, [(1, "a")]), vocabulary, str(tmp_path))


def test_ignores_files_from_failed_task_attempts(spark, vocabulary, tmp_path):
    class FailOnceVocabulary(Vocabulary):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return Vocabulary.encode(self, texts)

    docs = documents(spark, [(1, "one"), (2, "two")])
    store = TokenStore.write(
        docs, FailOnceVocabulary(vocabulary.definition, 0), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.dac"))) == 2 * store.segments().count()
    assert collect_sorted_rows(store.documents(), "doc_id", "start") == [(1, 0), (2, 2)]
