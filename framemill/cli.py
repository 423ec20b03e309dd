"""The `framemill` command: run a job on real folders, or a query on the store's tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from framemill import queries, settings
from framemill.media.tools import (
    FfmpegCutter,
    FfprobeProber,
    OpenCvCodec,
    decode_grey_with_opencv,
)
from framemill.plans.extract import (
    extract_folder,
    find_outdated_images,
    split_and_extract,
)
from framemill.plans.medallion import Lakehouse
from framemill.plans.segment_folder import SegmentFolder
from framemill.plans.split import segment_manifest, split_folder
from framemill.sinks.outputs import Outcome
from framemill.sources.folders import scan_folder, stream_folder
from framemill.storage.locations import escape_glob
from framemill.storage.scratch import scratch_scope
from framemill.streaming.gold import load_gold
from framemill.streaming.ingest import ingest_folder
from framemill.streaming.runner import StreamRun
from framemill.streaming.watch import watch_images, watch_to_gold, watch_videos

_CLI_OPTIONS = {
    "input_dir": {"help": "folder to read"},
    "output_dir": {"help": "folder that holds the job's files and tables"},
    "image_dir": {"help": "folder of the images that other runs have written"},
    "manifest": {"help": "Parquet table in which those runs recorded their images"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "data_dir": {"help": "folder that holds the store's Parquet tables"},
    "--seconds": {
        "type": int,
        "choices": settings.SEGMENT_SECONDS,
        "default": settings.DEFAULT_SEGMENT_SECONDS,
        "help": "segment length",
    },
    "--extension": {
        "choices": settings.VIDEO_EXTENSIONS,
        "default": settings.DEFAULT_VIDEO_EXTENSION,
        "help": "which videos to take",
    },
    "--image-format": {
        "choices": settings.IMAGE_FORMATS,
        "default": settings.DEFAULT_IMAGE_FORMAT,
    },
    "--fail-on-unreadable": {
        "action": "store_true",
        "help": "stop at a clip that doesn't open",
    },
    "--ffmpeg": {
        "dest": "cutter",
        "action": "store_const",
        "const": FfmpegCutter(),
        "help": "cut with ffmpeg, for videos that are not Motion JPEG",
    },
    "--ffprobe": {
        "dest": "prober",
        "action": "store_const",
        "const": FfprobeProber(),
        "help": "measure with ffprobe, for fragmented files and other containers",
    },
    "--opencv": {
        "dest": "codec",
        "action": "store_const",
        "const": OpenCvCodec(),
        "help": "decode with OpenCV, for videos that are not Motion JPEG",
    },
    "--retry": {
        "action": "store_true",
        "help": "also try the videos that had problems again",
    },
    "--database": {"help": "catalog database in which the tables appear"},
    "--format": {"help": "file format of new tables, such as orc; parquet by default"},
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--every": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
    "--output-dir": {
        "help": "where the query keeps its files and tables; reuse it to resume"
    },
    "--save": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("framemill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"framemill {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except FileNotFoundError as error:
        raise SystemExit(f"framemill {args.command}: {error}") from error


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def writes_output(query: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(query).parameters


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut the videos of a folder tree into segment files."""
    folders = (args.input_dir, args.output_dir)
    _print_summary(
        split_folder(spark, *folders, args.seconds, args.extension, *_get_tools(args))
    )


def _resplit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut only the videos of a folder tree that are new or have been written again."""
    folder = SegmentFolder(spark, args.output_dir, args.seconds, *_get_tools(args))
    segments_df = folder.apply(
        scan_folder(spark, args.input_dir, args.extension), args.retry
    )
    segments_df.groupBy("action").count().orderBy("action").show()
    print(
        f"{folder.manifest.outdated().count()} segment files are outdated; `outdated` lists them"
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every frame of the clips of a folder tree as an image file."""
    options = (args.image_format, args.extension, args.fail_on_unreadable, args.codec)
    _print_summary(extract_folder(spark, args.input_dir, args.output_dir, *options))


def _split_and_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut the videos of a folder tree, then write the frames of the segments."""
    videos_df = scan_folder(spark, args.input_dir, args.extension)
    tools = args.cutter, args.codec, args.prober
    _print_summary(split_and_extract(videos_df, args.output_dir, args.seconds, *tools))


@scratch_scope()
def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the videos directly in a folder."""
    _print_summary(
        _create_lakehouse(spark, args).refresh(_scan_input_videos(spark, args))
    )


@scratch_scope()
def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new and rewritten videos directly in a folder to bronze, silver and gold."""
    _print_summary(
        _create_lakehouse(spark, args).update(
            _scan_input_videos(spark, args), args.retry
        )
    )


@scratch_scope()
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the images and the manifest that other runs left."""
    lakehouse = _create_lakehouse(spark, args)
    manifest_df = spark.read.parquet(escape_glob(args.manifest))
    images_df = scan_folder(spark, args.image_dir, settings.DEFAULT_IMAGE_FORMAT)
    lakehouse.backfill(_scan_input_videos(spark, args), manifest_df, images_df)
    print(f"{lakehouse.gold.read().count()} rows in gold")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry each video that appears in a folder tree through bronze, silver and gold."""
    source_args = args.input_dir, args.extension
    gold_df = watch_to_gold(
        _create_lakehouse(spark, args), *source_args, _run(args), args.files_per_batch
    )
    print(f"{gold_df.count()} rows in gold")


def _watch_videos(spark: SparkSession, args: argparse.Namespace) -> None:
    """Only the first stream of `watch`: enter arriving videos in bronze and silver."""
    source_args = args.input_dir, args.extension
    silver_df = watch_videos(
        _create_lakehouse(spark, args), *source_args, _run(args), args.files_per_batch
    )
    print(f"{silver_df.count()} rows in silver")


def _watch_images(spark: SparkSession, args: argparse.Namespace) -> None:
    """Only the second stream of `watch`: load the images that silver names into gold."""
    gold_df = watch_images(
        _create_lakehouse(spark, args), _run(args), args.files_per_batch
    )
    print(f"{gold_df.count()} rows in gold")


def _load_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each image that appears in a folder tree into gold, with its source from a manifest."""
    extension = settings.DEFAULT_IMAGE_FORMAT
    manifest_path = escape_glob(args.manifest)
    images_df = stream_folder(spark, args.image_dir, extension, args.files_per_batch)
    gold_df = load_gold(
        images_df,
        spark.read.parquet(manifest_path),
        _create_lakehouse(spark, args),
        _run(args),
    )
    print(f"{gold_df.count()} rows in gold")


def _outdated(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the segment and image files of videos that have since been replaced or left out."""
    segments_df = segment_manifest(spark, args.output_dir).outdated()
    images_df = find_outdated_images(spark, args.output_dir)
    _show_or_save(
        images_df.unionByName(segments_df, allowMissingColumns=True), args.save
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy each file that arrives in a folder tree into a table, once."""
    folders = args.input_dir, args.output_dir, args.checkpoint
    ingested_df = ingest_folder(spark, *folders, args.every, args.files_per_batch)
    print(f"{ingested_df.count()} files in the table")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the store's tables."""
    query = get_available_queries()[args.name]
    if args.output_dir and not writes_output(query):
        raise SystemExit(f"{args.name} writes nothing; use --save to keep its result")
    parameters = inspect.signature(query).parameters
    if "codec" in parameters and not args.codec:
        raise SystemExit(f"{args.name} needs a codec; use --opencv")
    provided_args = vars(args) | {"decode": args.codec and decode_grey_with_opencv}
    query_kwargs = {
        name: provided_args[name] for name in parameters if provided_args.get(name)
    }
    _show_or_save(query(spark, **query_kwargs), args.save)


def _get_tools(args: argparse.Namespace) -> tuple:
    return args.cutter, args.prober


def _create_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    codec = getattr(args, "codec", None)
    return Lakehouse(
        spark, args.output_dir, args.database, codec=codec, format=args.format
    )


def _run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _scan_input_videos(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return scan_folder(spark, args.input_dir, args.extension, recursive=False)


def _show_or_save(df: DataFrame, save_path: str | None) -> None:
    if save_path:
        df.write.parquet(save_path)
    else:
        df.show(truncate=False)


def _print_summary(result: Outcome) -> None:
    error_count = result.problems.count()
    print(f"{result.rows.count()} outputs, {error_count} problems")
    if error_count:
        result.problems.select("path", "error").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    video_args = ["input_dir", "output_dir", "--extension"]
    split_args = ["--seconds", "--ffmpeg", "--ffprobe"]
    table_args = ["--database", "--format"]
    stream_args = ["checkpoint", "--every", "--files-per-batch"]
    tool_args = ["--ffmpeg", "--ffprobe", "--opencv"]
    commands = {
        "split": (_split, [*video_args, *split_args]),
        "resplit": (_resplit, [*video_args, *split_args, "--retry"]),
        "extract": (
            _extract,
            [*video_args, "--image-format", "--fail-on-unreadable", "--opencv"],
        ),
        "split-and-extract": (
            _split_and_extract,
            [*video_args, *split_args, "--opencv"],
        ),
        "refresh": (_refresh, [*video_args, *table_args, "--opencv"]),
        "update": (_update, [*video_args, *table_args, "--opencv", "--retry"]),
        "backfill": (_backfill, [*video_args, "manifest", "image_dir", *table_args]),
        "watch": (_watch, [*video_args, *stream_args, *table_args, "--opencv"]),
        "watch-videos": (
            _watch_videos,
            [*video_args, *stream_args, *table_args, "--opencv"],
        ),
        "watch-images": (_watch_images, ["output_dir", *stream_args, *table_args]),
        "load-gold": (
            _load_gold,
            ["image_dir", "manifest", "output_dir", *stream_args, *table_args],
        ),
        "outdated": (_outdated, ["output_dir", "--save"]),
        "ingest": (_ingest, ["input_dir", "output_dir", *stream_args]),
        "query": (
            _query,
            ["name", "data_dir", "--output-dir", "--save", "--format", *tool_args],
        ),
    }
    query_names = sorted(get_available_queries())
    options = _CLI_OPTIONS | {
        "name": {
            "choices": query_names,
            "metavar": "name",
            "help": ", ".join(query_names),
        }
    }
    parser = argparse.ArgumentParser(prog="framemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **options[arg_name])
    return parser
