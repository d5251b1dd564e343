"""Documents are segmented only at topic changes. All test data is synthetic."""

import random

from tests.awkward_tables import START_TIME, write_tables
from tests.plain_jobs import group_rows, read_deduplicated_lines
from tests.traffic import measured_traffic
from wordheft.plans.keywords import segment_documents


def test_passage_boundaries_match_topic_changes(spark, tmp_path):
    rng = random.Random(0)
    topics_by_doc = {
        "mixed": ["sea"] * 40 + ["farm"] * 60 + ["sea"] * 32,
        "even": ["city"] * 90,
    }

    def make_line(topic: str) -> str:
        return " ".join(f"{topic}{rng.randrange(30)} the" for _ in range(5))

    lines = [
        ("all", name, 100 * n, make_line(topic), START_TIME)
        for name, line_topics in topics_by_doc.items()
        for n, topic in enumerate(line_topics)
    ]
    data_dir = write_tables(tmp_path, corpus_lines=lines + lines[::7])
    passages = sorted(segment_documents(spark, data_dir).collect())
    assert [row[1:7] for row in passages] == [
        ("even", 1, 0, 8900, 90, 900),
        ("mixed", 1, 0, 3900, 40, 400),
        ("mixed", 2, 4000, 9900, 60, 600),
        ("mixed", 3, 10_000, 13_100, 32, 320),
    ]
    names = [
        [word.rstrip("0123456789") for word in row.passage_name.split()]
        for row in passages
    ]
    assert names == [[topic] * 5 for topic in ("city", "sea", "farm", "sea")]


def test_every_edge_case_line_is_in_exactly_one_passage(spark, awkward_dir):
    passages = sorted(
        segment_documents(spark, awkward_dir, block_words=5, window=1).collect()
    )
    passages_by_doc = group_rows(passages, "corpus", "file_name")
    assert len(passages) > len(passages_by_doc)
    for doc, lines in group_rows(
        read_deduplicated_lines(awkward_dir), "corpus", "file_name"
    ).items():
        offsets = [line["byte_offset"] for line in lines]
        for passage_no, row in enumerate(passages_by_doc[doc], 1):
            covered = offsets[: row.line_count]
            offsets = offsets[row.line_count :]
            assert (row.passage_no, row.first_offset, row.last_offset) == (
                passage_no,
                covered[0],
                covered[-1],
            )
        assert offsets == []


def test_long_document_is_segmented_without_replicating_words_per_window(
    spark, tmp_path
):
    def make_line(n: int) -> str:
        return " ".join([f"theme{n // 32}"] * 4 + [f"own{n}-{i}" for i in range(36)])

    lines = [("all", "long", n, make_line(n), START_TIME) for n in range(1088)]
    data_dir = write_tables(tmp_path, corpus_lines=lines)
    with measured_traffic(spark) as shuffle_metrics:
        passages = sorted(segment_documents(spark, data_dir).collect())
    assert [row.first_offset for row in passages] == list(range(0, len(lines), 32))
    assert 0 < shuffle_metrics.rows < 5 * 40 * len(lines)
