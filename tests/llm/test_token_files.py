import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tastemesh.llm import tokens
from tastemesh.llm.token_files import read_manifest, read_token_files, write_token_files
from tastemesh.llm.tokens import BatchEncoder, encoder_for, read_vocabulary
from tastemesh.settings import configured
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *"ab Z9.,'\n\t\r!é語😀  　\u0085\x1c\x00²",
    " ",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "$|",
    "é",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)]).slice(1), 7
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=10),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(encoder_for(vocabulary), texts) == [
        plain_ids(text) + [7] for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    for text in (generate_text(seed % 3, 30) for seed in range(9)):
        assert encode_texts(encoder_for(vocabulary), [text]) == [plain_ids(text) + [7]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    texts = ["Hello,  World. It's", "", " "]
    expected = Tokenizer.from_str(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(BatchEncoder(vocabulary), texts) == [
        encoding.ids + [7] for encoding in expected
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows()
        + make_document_rows(generate_text(n, n) for n in range(40))[::-1],
        [],
    ],
    ids=["odd", "empty"],
)
def test_files_contain_all_documents_sorted_by_id(
    spark, at_any_size, tmp_path, vocabulary, plain_ids, rows
):
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, end_id=0, n_shards=3
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert to_multiset([(row.doc_id, row.token_ids) for row in stored]) == to_multiset(
        [(row[0], plain_ids(row[1]) + [0]) for row in rows]
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored] == [
        sum(len(row.token_ids) for row in stored[:i]) for i in range(len(stored))
    ]
    file_doc_ids = [
        doc_id
        for path in sorted(tmp_path.glob("shards/*.orc"))
        for doc_id in orc.read_table(path)["doc_id"].to_pylist()
    ]
    assert file_doc_ids == [row.doc_id for row in stored]
    assert sum(
        shard.n_docs for shard in read_manifest(spark, str(tmp_path)).collect()
    ) == len(rows)


def test_skewed_id_is_split_across_shards_preserving_order(spark, tmp_path, vocabulary):
    docs_df = documents(
        spark,
        [(n if n % 2 else 300, generate_text(n, 5), "en", "web") for n in range(600)],
    )
    for n_shards in (1, 6):
        write_token_files(
            docs_df, f"{tmp_path}/{n_shards}", vocabulary, end_id=0, n_shards=n_shards
        )
    assert (
        max(shard.n_docs for shard in read_manifest(spark, f"{tmp_path}/6").collect())
        < 160
    )
    assert to_multiset(read_token_files(spark, f"{tmp_path}/1")) == to_multiset(
        read_token_files(spark, f"{tmp_path}/6")
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, vocabulary
):
    rows = [(2 * i, generate_text(i, 30), "en", "web") for i in range(6000)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        vocabulary,
        end_id=0,
        n_shards=1,
        stripe_bytes=1 << 16,
    )
    (shard,) = map(orc.ORCFile, tmp_path.glob("shards/*.orc"))
    assert shard.nstripes >= 3 and shard.row_index_stride == 1000

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert (
            read_token_files(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            >= 3
        )

    def count_matched_and_scanned_rows(doc_id):
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            filtered_df = read_token_files(spark, str(tmp_path)).filter(
                f"doc_id = {doc_id}"
            )
            n_matched = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(5000) == (1, 1000)
    # An odd id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5001) == (0, 0)
