"""Schema definitions for the footage store's tables."""

FILE_LISTING = "path string, modificationTime timestamp, length bigint"
FILE_CONTENT = f"{FILE_LISTING}, content binary"

# Each notification represents one write to the store. A redelivery is an exact duplicate row.
_NOTIFICATION_FIELDS = "arrival_id bigint, arrived_at timestamp"

TABLE_SCHEMAS = {
    "raw_videos": FILE_CONTENT,
    "video_uploads": f"{_NOTIFICATION_FIELDS}, {FILE_CONTENT}",
    "video_catalog": FILE_LISTING,
    "video_arrivals": f"{_NOTIFICATION_FIELDS}, {FILE_LISTING}",
    "video_clips": FILE_CONTENT,
    "frame_images": FILE_CONTENT,
    "image_arrivals": f"{_NOTIFICATION_FIELDS}, {FILE_CONTENT}",
    "frame_manifest": f"{FILE_LISTING}, img_path string, recorded_at timestamp",
    "frame_labels": "path string, label string, labelled_at timestamp",
}
