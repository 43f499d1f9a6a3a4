"""Test data builders. All rows and files are synthetic, including the deliberately corrupt ones."""

import io
import shutil
import struct
import zipfile
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tablelearn.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

# Large enough that consecutive IDs collide if they are cast to double.
LARGE_ID = 2**62 + 1


def png(samples: np.ndarray, filters=(0,), chunk_size: int = 1 << 20) -> bytes:
    """Encode a (height, width, 1-4 channels) byte array as PNG, cycling through the row filters."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), [(1, 0), (1, 0), (0, 0)])
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((samples[row] - predictors[filter_type][row]) % 256)
            .astype("u1")
            .tobytes()
        )
    data = zlib.compress(scanlines)
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    chunks = [b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)]
    chunks += [
        b"IDAT" + data[i : i + chunk_size] for i in range(0, len(data), chunk_size)
    ]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in [*chunks, b"IEND"]
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def make_noise(*shape: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, shape, dtype=np.uint8)


def make_npz(compressed: bool = False, **arrays) -> bytes:
    buffer = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(buffer, **arrays)
    return buffer.getvalue()


def make_digit_image(label: int, seed: int = 0) -> np.ndarray:
    """Return a 28x28 image of faint noise with a bar whose position encodes the label."""
    image = make_noise(28, 28, seed=seed) // 8
    image[2 * label + 4 : 2 * label + 6] = 255
    return image


def _encode_protobuf(fields: dict[int, int | bytes]) -> bytes:
    """Encode a protobuf message. All tags, integer values and lengths must be below 128."""
    return b"".join(
        (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value)]) + value
        )
        for field_number, value in fields.items()
    )


def make_channel_mean_onnx() -> bytes:
    """Build a single-node ONNX model that computes the per-channel mean of an image."""
    float_tensor_type = _encode_protobuf({1: _encode_protobuf({1: 1})})
    node = _encode_protobuf({1: b"x", 2: b"y", 4: b"GlobalAveragePool"})
    input_info, output_info = (
        _encode_protobuf({1: name, 2: float_tensor_type}) for name in (b"x", b"y")
    )
    graph = _encode_protobuf({1: node, 2: b"means", 11: input_info, 12: output_info})
    return _encode_protobuf({1: 8, 7: graph, 8: _encode_protobuf({2: 13})})


def write_files(folder: Path, files: dict[str, bytes | None]) -> None:
    """Write each file to its relative path under `folder`, skipping those whose content is None."""
    for relative_path, content in files.items():
        if content is not None:
            (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (folder / relative_path).write_bytes(content)


class UnpickleGuard:
    """Raises ZeroDivisionError if it is ever unpickled."""

    def __reduce__(self):
        return divmod, (1, 0)


def make_edge_case_archives() -> dict[str, bytes | None]:
    """Return NPZ archives keyed by "<expected status of the training arrays>: <edge case>"."""
    x = np.stack([make_digit_image(i, i) for i in range(4)])
    y = np.arange(4, dtype=np.uint8)
    valid_npz = make_npz(x_train=x, y_train=y, x_test=x[:2], y_test=y[:2])
    # Synthetic test data: deliberately corrupted files.
    bit_flipped = bytearray(valid_npz)
    bit_flipped[400] ^= 1
    non_array_zip = io.BytesIO()
    with zipfile.ZipFile(non_array_zip, "w") as archive:
        archive.writestr("x_train.npy", b"plain text")
    return {
        "ok: plain": valid_npz,
        "ok: same file again": valid_npz,
        "ok: column-major": make_npz(
            True, x_train=np.asfortranarray(x), y_train=y.astype(">i2")
        ),
        "ok: bad labels": make_npz(
            x_train=x, y_train=[-1, 3, 2**32 + 3, 10], x_test=x, y_test=y + 8
        ),
        "ok: no examples": make_npz(x_train=x[:0], y_train=y[:0]),
        "unreadable: null": None,
        "unreadable: empty": b"",
        "unreadable: cut": valid_npz[:-30],
        "unreadable: checksum": bytes(bit_flipped),
        "unreadable: no array, and a member missing": non_array_zip.getvalue(),
        "missing_key: other case": make_npz(x_train=x, Y_train=y, x_test=x, y_test=y),
        "pickled: labels": make_npz(
            x_train=x[:, :3], y_train=np.array([UnpickleGuard()] * 4)
        ),
        "bad_shape: size": make_npz(x_train=x[:, :27], y_train=y[:3]),
        "bad_shape: signed": make_npz(x_train=x.astype(np.int8), y_train=y),
        "bad_shape: float labels": make_npz(x_train=x, y_train=y / 1),
        "bad_shape: label column": make_npz(x_train=x, y_train=y[:, None]),
        "unequal_length: short": make_npz(x_train=x, y_train=y[:3]),
    }


def _make_invalid_pixels(pixels: list) -> list:
    return [
        None,
        [],
        pixels[:-1],
        [*pixels, 0],
        [None, *pixels[1:]],
        [*pixels[1:], 256],
        [-1, *pixels[1:]],
    ]


def _make_digit_image_rows() -> list[tuple]:
    valid = make_digit_image(1).tolist()
    ragged = [valid[0][:-1], [*valid[1], 0], *valid[2:]]
    edge_cases = [
        None,
        [],
        valid[:27],
        [*valid, None],
        [None, *valid[1:]],
        ragged,
        [[None] * 28] * 28,
    ]
    edge_cases += [
        [[pixel, *valid[0][1:]], *valid[1:]] for pixel in (None, -1, 256, 2**31 - 1)
    ]
    edge_cases += [
        [[None, 300, *valid[0][2:]], *valid[1:]],
        [[0] * 28] * 28,
        valid,
        valid,
    ]
    labels = [0, 1, 2, 3, 5, 6, 7, 9]
    rows = [
        ("train", make_digit_image(labels[i % 8], i).tolist(), labels[i % 8])
        for i in range(75)
    ]
    rows += [("test", make_digit_image(i % 9, i).tolist(), i % 9) for i in range(37)]
    for split in ("train", "test"):
        rows += [(split, image, 1) for image in edge_cases]
        rows += [(split, valid, label) for label in (None, -1, 10, 255)]
    invalid_splits = (None, "", "Train", "test ", "train\n", "a/b=c", "x" * 300, "ñ")
    rows += [(split, valid, 1) for split in invalid_splits]
    ids = [-(2**63), -5, 0, 2**63 - 1, *range(LARGE_ID, LARGE_ID + len(rows) - 4)]
    ids = np.random.default_rng(0).permutation(ids).tolist()
    return [(ids[i], [7, 7, None, i][i % 4], *row) for i, row in enumerate(rows)]


def _make_digit_feed_rows() -> list[tuple]:
    def at_hour(hours: float) -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=hours)

    pixels = make_digit_image(3).ravel().tolist()
    microsecond = timedelta(microseconds=1)
    rows = [
        (
            i,
            at_hour(2 * i),
            at_hour(2 * i + 0.1),
            make_digit_image(i % 10, i).ravel(),
            i % 10,
        )
        for i in range(40)
    ]
    rows += [rows[0]] * 12 + [
        (1, at_hour(900), at_hour(130), invalid, 3)
        for invalid in _make_invalid_pixels(pixels)
    ]
    rows += [(2, at_hour(900), at_hour(3), pixels, label) for label in (None, -1, 10)]
    rows += [
        (3, None, at_hour(24) - microsecond, pixels, 5),
        (LARGE_ID, None, at_hour(24), pixels, 5),
    ]
    rows += [
        (4, at_hour(9), at_hour(1), pixels, 6),
        (5, at_hour(0), at_hour(200), pixels, 6),
    ]
    rows += [
        (50, at_hour(5), at_hour(6), pixels, 2),
        (50, at_hour(5), at_hour(6) + microsecond, pixels, 1),
    ]
    rows += [
        (51, at_hour(5), at_hour(6), pixels, 2),
        (51, at_hour(5), at_hour(6), pixels, 1),
    ]
    rows += [
        (52, at_hour(5), at_hour(6), pixels, 2),
        (52, at_hour(5), at_hour(6), [0] * 784, 2),
    ]
    return [(record_id, 7, *rest) for record_id, *rest in rows]


def _make_digit_wide_rows() -> list[tuple]:
    one_hot = np.eye(10).tolist()
    pixels = (make_digit_image(2).ravel() / 255).tolist()
    rows = [
        [*one_hot[i % 9], *make_digit_image(i % 9, i).ravel() / 255] for i in range(36)
    ]
    rows += [
        [*one_hot[2], *pixels[:-1], value]
        for value in (None, NAN, INF, 255.0, -0.5, -0.0, 1.0)
    ]
    for first, second in [
        (0, 0),
        (1, 1),
        (1, None),
        (1, NAN),
        (0.5, 0.5),
        (2, 0),
        (1, -0.0),
    ]:
        rows.append([first, second, *[0.0] * 8, *pixels])
    return [
        (LARGE_ID + i, *row) for i, row in enumerate([*rows, rows[0], [None] * 794])
    ]


def _make_plant_photo_rows() -> list[tuple]:
    shapes = [
        (1, 1, 3),
        (128, 128, 3),
        (5, 300, 1),
        (140, 9, 4),
        (1, 7, 3),
        (20, 31, 3),
    ]
    files = [png(make_noise(*shapes[i % 6], seed=i), (i % 5, 4, 3)) for i in range(18)]
    class_names = [
        "Zinnia",
        "aster",
        "ñame",
        "two words",
        "\U0001f331",
        "ｚ",
        "_hidden",
        "a%20+b:c",
    ]
    rows = [
        ("train", f"train/{class_names[i % 8]}/{i}.png", content, [0, 2, 1000][i % 3])
        for i, content in enumerate(files)
    ]
    # Synthetic test data: missing and truncated files, and an HTML page instead of an image.
    unreadable = [
        None,
        b"",
        b"<html>moved</html>",
        files[5][:-1],
        files[5][:-12],
        files[5][:60],
    ]
    rows += [("train", "train/broken/same.png", content, 5) for content in unreadable]
    paths = ["no_folder.png", "/root.png", "a/../b.png", "x/" + "y" * 300 + "/z.png"]
    rows += [
        ("train", path, files[0], label) for path, label in zip(paths, (None, -1, 0, 0))
    ]
    rows += [
        ("test", "test/aster/0.png", files[0], 9),
        (None, "aster/0.png", files[1], 1),
    ]
    return [(LARGE_ID - i, *row) for i, row in enumerate(rows)]


def _make_line_point_rows() -> list[tuple]:
    points = [(x, 2.0 * x) for x in range(0, 100, 3)] + [
        (4.0, -8.0),
        (4.0, -8.0),
        (-3.0, -6.0),
    ]
    points += [
        (None, 1.0),
        (1.0, None),
        (NAN, 1.0),
        (1.0, NAN),
        (-INF, 1.0),
        (1.0, INF),
    ]
    return [(LARGE_ID + i, *point) for i, point in enumerate(points)]


def _make_score_log_rows(image_ids: list[int]) -> list[tuple]:
    rng, rows = np.random.default_rng(1), []
    for i in range(300):
        run_id, phase = [1, 1, 2, LARGE_ID][i % 4], [
            "train",
            "validation",
            "validation",
        ][i % 3]
        image_id = [None, -7, *image_ids[:20]][i % 22]
        rows.append(
            (
                run_id,
                1 + i % 7 % 3,
                phase,
                i % 5 // 2,
                image_id,
                i % 10,
                rng.normal(0, 3, 10),
            )
        )
    logits = [float(i) for i in range(10)]
    invalid_logits = [
        None,
        [],
        logits[:9],
        [*logits, 1.0],
        *([*logits[:9], z] for z in (None, NAN, INF, -INF)),
    ]
    rows += [
        (run_id, 9, "validation", 0, 1, 3, invalid)
        for invalid in invalid_logits
        for run_id in (2, 3)
    ]
    rows += [(1, 1, "train", 9, 1, label, logits) for label in (None, -1, 10)]
    rows += [
        (4, 1, "validation", 0, None, label, [0.0, -0.0] * 5) for label in (0, 1, 1)
    ]
    rows += [(5, 1, "validation", 0, 1, 0, [1000 * z for z in logits])]
    rows += [
        (5, 2, "validation", 0, 1, 9, [1000 * z for z in logits]),
        (6, 1, "Train", 0, 1, 9, logits),
    ]
    for i in range(32):
        rows += [
            (7, epoch, "validation", 0, 1, 9 * (i == 0), logits) for epoch in (1, 2)
        ]
    entries = [
        (LARGE_ID + i, *row, BASE_TIMESTAMP + timedelta(hours=i))
        for i, row in enumerate(rows)
    ]
    return entries + entries[::9] + [entries[1]] * 150


def _make_embedding_rows() -> list[tuple]:
    vectors = np.random.default_rng(2).normal(0, 0.1, (40, 64)).tolist()
    rows = [(vector, [0, 2, 5, 700][i % 4]) for i, vector in enumerate(vectors)]
    rows += [
        (None, 1),
        ([], 1),
        (vectors[0][:63], 1),
        (vectors[0], None),
        (vectors[0], -1),
    ]
    rows += [([*vectors[0][:63], value], 1) for value in (None, NAN, INF)]
    return [(3 * i, *row) for i, row in enumerate([*rows, rows[0]])]


def write_table(folder: Path, template_dir: str, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet input table, using the schema of the same table in `template_dir`."""
    schema = pq.read_schema(Path(template_dir, f"{name}.parquet")).remove_metadata()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _write_tables(
    folder: Path, template_dir: str, tables: dict[str, list[tuple]]
) -> None:
    model_tables = {"net_weights", "residual_model"}
    for name in model_tables:
        shutil.copyfile(
            Path(template_dir, f"{name}.parquet"), folder / f"{name}.parquet"
        )
    for name in SCHEMAS.keys() - model_tables:
        write_table(folder, template_dir, name, tables.get(name, []))


def write_empty_tables(folder: Path, template_dir: str) -> None:
    _write_tables(folder, template_dir, {})


def write_edge_case_tables(folder: Path, template_dir: str) -> None:
    image_rows = _make_digit_image_rows()
    archive_rows = [
        (i - 1, "same name ñ.npz", BASE_TIMESTAMP + timedelta(hours=i % 3), content)
        for i, content in enumerate(make_edge_case_archives().values())
    ]
    tables = {
        "digit_images": image_rows,
        "digit_feed": _make_digit_feed_rows(),
        "digit_archives": archive_rows,
        "digit_wide": _make_digit_wide_rows(),
        "plant_photos": _make_plant_photo_rows(),
        "line_points": _make_line_point_rows(),
        "score_log": _make_score_log_rows([row[0] for row in image_rows]),
        "embeddings": _make_embedding_rows(),
    }
    _write_tables(folder, template_dir, tables)
