import zlib
from itertools import accumulate

import pyarrow as pa
import pytest

from skyledger.llm import plans, token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.encoding import to_uint32_bytes, load_reference_encoder

VOCABULARY_FILE = "byte_bpe_50k.json"
ROWS = make_edge_case_rows(3000) + [(500 - i, generate_text(i, i)) for i in range(60)]


def reference_token_records(rows, vocabulary_path):
    encoded = list(
        map(load_reference_encoder(vocabulary_path, 0), (text for _, text in rows))
    )
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), to_uint32_bytes(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "data set"
    size_options = {"sequence_length": 16, "batch_sequences": 8, "file_batches": 20}
    token_files.write_token_files(
        make_documents_df(spark, ROWS),
        str(output_dir),
        vocabulary(VOCABULARY_FILE),
        0,
        **size_options
    )
    return output_dir


def test_documents_round_trip_across_sequence_and_file_boundaries(
    spark, vocabulary, folder
):
    (folder / "tokens-000000-0000-abandoned.arrows").write_bytes(
        b"left by a lost executor"
    )
    expected = reference_token_records(
        normalize_document_rows(ROWS), vocabulary(VOCABULARY_FILE)
    )
    assert (
        collect_sorted_rows(token_files.read_documents(spark, str(folder))) == expected
    )


def test_token_offsets_are_contiguous_across_partitions(
    spark, vocabulary, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vocabulary_path = vocabulary(VOCABULARY_FILE)
    manifest_df = token_files.write_token_files(
        make_documents_df(spark, ROWS), str(tmp_path), vocabulary_path, 0
    )
    assert manifest_df.select("part").distinct().count() > 4
    expected = reference_token_records(normalize_document_rows(ROWS), vocabulary_path)
    assert (
        collect_sorted_rows(token_files.read_documents(spark, str(tmp_path)))
        == expected
    )


def test_sequences_support_zero_copy_random_access(spark, vocabulary, folder):
    ids, n_sequences = [], 0
    entries = (
        token_files.read_manifest(spark, str(folder)).orderBy("first_token").collect()
    )
    for entry in entries:
        assert (entry.first_token, entry.first_sequence) == (len(ids), n_sequences)
        token_file, baseline_bytes = (
            token_files.TokenFile(str(folder), entry),
            pa.total_allocated_bytes(),
        )
        reversed_sequences = [
            token_file[index] for index in reversed(range(len(token_file)))
        ]
        assert pa.total_allocated_bytes() <= baseline_bytes
        for sequence, mask in reversed(reversed_sequences):
            assert len(sequence) == len(mask) == 16
            ids += sequence.filter(mask).to_pylist()
        n_sequences += len(token_file)
        token_file.close()
    expected = reference_token_records(
        normalize_document_rows(ROWS), vocabulary(VOCABULARY_FILE)
    )
    assert len(entries) > 3 and to_uint32_bytes(ids) == b"".join(
        row[3] for row in expected
    )


def test_files_are_standard_arrow_ipc_streams(spark, folder):
    entry = token_files.read_manifest(spark, str(folder)).first()
    table = pa.ipc.open_stream((folder / entry.file).read_bytes()).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    assert table.num_rows == entry.n_sequences


def test_existing_dataset_is_not_overwritten(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, []), str(folder), vocabulary(VOCABULARY_FILE), 0
        )


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), vocabulary(VOCABULARY_FILE), 0
    )
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir, sample_texts, vocabulary):
    expected = reference_token_records(
        sorted(sample_texts.items()), vocabulary(VOCABULARY_FILE)
    )
    assert collect_sorted_rows(plans.token_file_contents(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
