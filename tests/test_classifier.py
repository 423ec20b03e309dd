"""Tests for the frame classifier, evaluated on holdout data."""

import itertools
from collections import defaultdict

import numpy as np

from framemill.media.jpeg import is_whole
from framemill.model import activity
from framemill.model.classifier import classify, get_latest_labels, train
from framemill.queries.model import (
    HOLDOUT_FROM,
    classify_frame_images,
    train_frame_classifier,
    video_activity_timeline,
)
from framemill.sinks.tables import Table
from tests.support import brute_force
from tests.support.footage import image, open_video
from tests.support.rows import (
    at,
    to_multiset,
    collect_dicts,
    file_row,
    frame,
    read_rows,
)


def verdict(path, label, hours=0):
    return {"path": path, "label": label, "labelled_at": at(hours)}


def held_out_labels(store):
    labels_by_path = defaultdict(list)
    for row in read_rows(store, "frame_labels"):
        if row["label"] is not None:
            labels_by_path[row["path"]].append(
                (-row["labelled_at"].timestamp(), row["label"])
            )
    return {
        row["path"]: min(labels_by_path[row["path"]])[1]
        for row in jpeg_rows(store)
        if row["path"] in labels_by_path
        and row["modificationTime"] >= HOLDOUT_FROM
        and is_whole(row["content"] or b"")
    }


def jpeg_rows(store):
    return [
        row for row in read_rows(store, "frame_images") if row["path"].endswith(".jpg")
    ]


def test_holdout_accuracy_exceeds_threshold(spark, sample_store):
    rows = collect_dicts(train_frame_classifier(spark, sample_store))
    expected = list(held_out_labels(sample_store).items())
    assert to_multiset([(row["path"], row["label"]) for row in rows]) == to_multiset(
        expected
    )
    assert np.mean([row["predicted"] == row["label"] for row in rows]) > 0.9


def test_scores_every_image_by_content_only(spark, sample_store):
    scores = {
        row.pop("path"): row
        for row in collect_dicts(classify_frame_images(spark, sample_store))
    }

    assert len(scores) == len(jpeg_rows(sample_store))
    scores_by_content = {}
    for row in jpeg_rows(sample_store):
        score = scores[row["path"]]
        assert scores_by_content.setdefault(row["content"], score) == score
        if is_whole(row["content"] or b""):
            assert score["predicted"] and 0 < score["confidence"] <= 1
        else:
            assert score == {"predicted": None, "confidence": None}
    labels = held_out_labels(sample_store)
    assert (
        np.mean([scores[path]["predicted"] == label for path, label in labels.items()])
        > 0.9
    )


def test_timeline_assigns_every_frame_to_its_maximal_span(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(activity, "BLOCK_FRAMES", 3)
    timeline_df = video_activity_timeline(spark, store, str(tmp_path))
    rows = collect_dicts(timeline_df.orderBy("path", "frame_index"))

    videos = list(brute_force.read_inputs(store, "raw_videos", brute_force.ANY_VIDEO))
    expected_frames = {
        (row["path"], n): frame_data
        for row, n, *frame_data in brute_force.frames(videos)
    }
    predictions_by_content, spans = {}, []
    for key, span_rows in itertools.groupby(
        rows, lambda row: (row["path"], row["predicted"])
    ):
        span_rows = list(span_rows)
        spans.append((*key, span_rows[0]["time_s"], span_rows[-1]["time_s"]))
        for row in span_rows:
            time_s, content = expected_frames.pop((row["path"], row["frame_index"]))
            assert row["time_s"] == time_s
            assert (row["span_start_s"], row["span_end_s"]) == spans[-1][2:]
            assert (
                predictions_by_content.setdefault(content, row["predicted"])
                == row["predicted"]
            )
    assert not expected_frames

    spans_df = activity.activity_spans_table(spark, f"{tmp_path}/activity").read()
    assert to_multiset(
        spans_df, "path", "predicted", "span_start_s", "span_end_s"
    ) == to_multiset(spans)
    problems_df = (
        activity.scored_frames_table(spark, f"{tmp_path}/activity").outcome().problems
    )
    unreadable_paths = [
        (row["path"],) for row in videos if not open_video(row["content"])
    ]
    assert to_multiset(problems_df, "path") == to_multiset(unreadable_paths)


def test_selects_latest_label_and_breaks_ties_alphabetically(spark):
    label_rows = [
        verdict("a", "empty"),
        verdict("a", "walkers", 1),
        verdict("a", None, 2),
    ]
    label_rows += [verdict("b", "walkers"), verdict("b", "vehicle"), verdict("c", None)]
    labels_df = get_latest_labels(frame(spark, "frame_labels", label_rows))
    assert to_multiset(labels_df) == to_multiset([("a", "walkers"), ("b", "vehicle")])


def test_uses_custom_decoder_for_training_and_scoring(spark, tmp_path):
    # The synthetic images contain no pixel data, so only the stub decoder can read them.
    def decode(content):
        return np.full((8, 8), len(content), np.uint8)

    images_df = frame(spark, "frame_images", [file_row("a", image("a"))])
    labels_df = frame(spark, "frame_labels", [verdict("a", "empty")])
    train(images_df, labels_df, f"{tmp_path}/model", at(5), decode)
    scores_df = classify(
        images_df, f"{tmp_path}/model", Table(spark, f"{tmp_path}/scores"), decode
    )
    assert to_multiset(scores_df) == to_multiset([("a", "empty", 1.0)])
