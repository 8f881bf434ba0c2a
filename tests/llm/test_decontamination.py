"""Test benchmark matching against a reference edit distance, and its recall on randomly edited copies."""

import random
import re
import string

import numpy as np

from recordmill.llm import queries
from recordmill.llm.cgk import find_closest_passage, embed_windows
from recordmill.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import frame, random_text, sample
from tests.support import sample_data_dir, to_sorted_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[column] + (left_char != right_char),
                    previous_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position, (num_removed, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = (
            text[:position]
            + rng.choice(string.ascii_lowercase) * num_inserted
            + text[position + num_removed :]
        )
    return text


def matches(spark, items, texts, **options):
    return to_sorted_tuples(
        find_leaks(
            frame(spark, enumerate(texts)),
            frame(spark, items, "item_id text"),
            **options,
        )
    )


def test_closest_passage_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (
            rng.choices("abc", k=rng.randint(1, max_length)) for max_length in (7, 11)
        )
        spans = [
            (start, end) for end in range(len(text) + 1) for start in range(end + 1)
        ]
        min_distance = min(
            edit_distance(pattern, text[start:end]) for start, end in spans
        )
        distance, start, end = find_closest_passage(pattern, text, min_distance)
        assert distance == min_distance == edit_distance(pattern, text[start:end])
        assert find_closest_passage(pattern, text, min_distance - 1) is None


def test_embedding_maps_deletion_to_small_hamming_distance():
    text, unrelated_text = np.random.default_rng(1).integers(
        97, 123, (2, 201), dtype=np.uint8
    )
    embedding = embed_windows(
        np.array([text[:200], np.delete(text, 3), unrelated_text[:200]]), range(100)
    )
    assert np.median((embedding[..., 0] != embedding[..., 1]).mean(axis=0)) < 0.05
    assert np.median((embedding[..., 0] != embedding[..., 2]).mean(axis=0)) > 0.9


def test_finds_exactly_the_contaminated_sample_documents(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [(item["item_id"], normalize(item["text"])) for item in sample("benchmark")]
    docs = [(doc["doc_id"], normalize(doc["text"])) for doc in sample("documents")]
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    )
    assert (
        expected
        and to_sorted_tuples(
            queries.benchmark_leaks(spark, sample_data_dir("sf0.01")),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_meets_recall_at_max_edit_distance_and_ignores_distant_copies(spark):
    rng = random.Random(2)
    items = [random_text(rng, rng.choice([6, 15, 30, 60, 200])) for _ in range(100)]
    near_copies = [apply_random_edits(rng, item, len(item) // 20) for item in items]
    distant_copies = [
        text
        for item in items[:20]
        for text in (
            apply_random_edits(rng, item, len(item) // 4),
            item[: len(item) // 2],
        )
    ]
    texts = [
        random_text(rng, 30) + passage + random_text(rng, 30)
        for passage in near_copies + distant_copies
    ]
    leaks = matches(spark, enumerate(items), texts, block_bytes=30_000)
    assert len(leaks) >= 95
    for doc_id, item_id, distance, start, end in leaks:
        assert doc_id == item_id and distance <= len(items[item_id]) // 20
        if len(items[item_id]) <= 300:
            assert (
                edit_distance(
                    items[item_id], re.sub(" +", " ", texts[doc_id][start:end])
                )
                == distance
            )


def test_handles_edge_case_rows(spark):
    item = "Quelle rivière traverse la ville de Zedbourg"
    cjk_item = "这是一个为了测试而编造的问题它没有任何空格也没有标点符号"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "Yes"),
        (5, cjk_item),
    ]
    uppercase_text = "🚲 " + item.upper().replace(" ", "!!\n")
    texts = [
        None,
        "",
        "Yes",
        uppercase_text,
        "word " * 500_000 + item,
        f"前{cjk_item}后",
        item[:20],
        item[20:],
    ]
    assert matches(spark, items, texts) == [
        (3, None, 0, 2, len(uppercase_text)),
        (3, 1, 0, 2, len(uppercase_text)),
        (4, None, 0, 2_500_000, 2_500_000 + len(item)),
        (4, 1, 0, 2_500_000, 2_500_000 + len(item)),
        (5, 5, 0, 1, len(cjk_item) + 1),
    ]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    item = random_text(random.Random(3), 20)
    docs_df = frame(spark, [(1, item), (None, "a"), (2, None), (2, None)])
    benchmark_df = frame(spark, [(1, item)], "item_id text")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df, "doc_id"
    ) == [(None,), (2,), (2,)]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
