"""Single-machine reference implementations of the jobs. They share no code with the library."""

import io
import struct
import zipfile
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _is_valid_pixels(pixels, length: int) -> bool:
    return len(pixels or []) == length and all(
        p is not None and 0 <= p <= 255 for p in pixels
    )


def split_ids(folder: str, split: str) -> list[int]:
    return sorted(
        row["image_id"] for row in rows(folder, "digit_images") if row["split"] == split
    )


@cache
def well_formed(folder: str) -> list[dict]:
    images = [
        row for row in rows(folder, "digit_images") if len(row["image"] or []) == 28
    ]
    valid_rows = [
        row
        for row in images
        if all(_is_valid_pixels(line, 28) for line in row["image"])
    ]
    return sorted(valid_rows, key=lambda row: row["image_id"])


def load_digits(
    folder: str, split: str | None = None
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the ids, features and labels of the valid images, sorted by id."""
    valid_rows = [row for row in well_formed(folder) if row["label"] in range(10)]
    split_rows = [row for row in valid_rows if split in (None, row["split"])]
    features = np.array([row["image"] for row in split_rows]).reshape(-1, 784) / 255
    return (
        [row["image_id"] for row in split_rows],
        features,
        np.array([row["label"] for row in split_rows]),
    )


def usable_feed(folder: str) -> list[dict]:
    feed = rows(folder, "digit_feed")
    return [
        row
        for row in feed
        if row["label"] in range(10) and _is_valid_pixels(row["pixels"], 784)
    ]


def wide_labels(folder: str) -> dict[int, int]:
    """Return the label of each valid `digit_wide` row, keyed by row id."""
    labels = {}
    for row in rows(folder, "digit_wide"):
        values = np.array([row[f"c{i}"] for i in range(794)], float)
        if sorted(values[:10]) == [0] * 9 + [1] and all(
            0 <= value <= 1 for value in values
        ):
            labels[row["row_id"]] = int(values[:10].argmax())
    return labels


def load_finite_points(folder: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.array(
        [(row["x"], row["y"]) for row in rows(folder, "line_points")], float
    )
    x, y = points[np.isfinite(points).all(axis=1)].T
    return x, y


def usable_embeddings(folder: str) -> list[dict]:
    full_length_rows = [
        row for row in rows(folder, "embeddings") if len(row["embedding"] or []) == 64
    ]
    finite_rows = [
        row
        for row in full_length_rows
        if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    return [
        row for row in finite_rows if row["label"] is not None and row["label"] >= 0
    ]


def archive_examples(folder: str, split: str) -> list[tuple[int, int, int, np.ndarray]]:
    """Return the archive id, index, label and pixels of every image in a valid x/y array pair."""
    examples = []
    for row in rows(folder, "digit_archives"):
        try:
            with np.load(io.BytesIO(row["content"] or b"")) as arrays:
                x, y = arrays[f"x_{split}"], arrays[f"y_{split}"]
        except (EOFError, KeyError, ValueError, zipfile.BadZipFile):
            continue
        if x.dtype == "u1" and y.dtype.kind in "iu" and x.shape == (*y.shape, 28, 28):
            examples += [
                (row["archive_id"], i, int(y[i]), x[i].flatten()) for i in range(len(y))
            ]
    return examples


def unpacked_archives(folder: str) -> list[tuple]:
    return [
        (archive_id, split, *example)
        for split in ("train", "test")
        for archive_id, *example in archive_examples(folder, split)
    ]


def archive_summary(folder: str) -> list[tuple]:
    """Return the training example count and pixel sum per archive and digit."""
    sums_by_key = {}
    for archive_id, _, label, pixels in archive_examples(folder, "train"):
        if label in range(10):
            sums_by_key.setdefault((archive_id, label), []).append(int(pixels.sum()))
    return [
        (*key, len(pixel_sums), sum(pixel_sums))
        for key, pixel_sums in sums_by_key.items()
    ]


def decode(content: bytes | None) -> np.ndarray | None:
    if not content or not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    width, height, _, color_type = struct.unpack(">IIBB", content[16:26])
    compressed, offset = b"", 8
    while offset < len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    n_channels = {0: 1, 2: 3, 6: 4}[color_type]
    stream = io.BytesIO(zlib.decompress(compressed))
    scanlines = [[0] * (width + 1) * n_channels]
    for _ in range(height):
        filter_type = stream.read(1)[0]
        scanline = [0] * n_channels
        for i, byte in enumerate(stream.read(width * n_channels)):
            a, b, c = scanline[i], scanlines[-1][i + n_channels], scanlines[-1][i]
            paeth = (
                min((a, b, c), key=lambda v: abs(a + b - c - v))
                if filter_type == 4
                else 0
            )
            scanline.append((byte + (0, a, b, (a + b) // 2, paeth)[filter_type]) % 256)
        scanlines.append(scanline)
    samples = np.array(scanlines).reshape(height + 1, width + 1, n_channels)[1:, 1:]
    return samples[:, :, [0, 0, 0] if n_channels == 1 else [0, 1, 2]]


@cache
def photos(folder: str) -> list[dict]:
    """Return the decodable photos, each with its pixel array under `rgb`."""
    decoded = [
        row | {"rgb": decode(row["content"])} for row in rows(folder, "plant_photos")
    ]
    return [row for row in decoded if row["rgb"] is not None]


def photo_descriptions(folder: str) -> list[tuple]:
    """Return each photo's id, class name and index, readable flag, size and channel sums."""
    class_names = {
        row["photo_id"]: row["path"].split("/")[-2] if "/" in row["path"] else None
        for row in rows(folder, "plant_photos")
    }
    class_indices = {
        name: index
        for index, name in enumerate(sorted(set(class_names.values()) - {None}))
    }
    stats_by_id = {
        photo["photo_id"]: (
            True,
            *photo["rgb"].shape[:2],
            *photo["rgb"].sum(axis=(0, 1)),
        )
        for photo in photos(folder)
    }
    unreadable_stats = (False, *[None] * 5)
    return [
        (i, name, class_indices.get(name), *stats_by_id.get(i, unreadable_stats))
        for i, name in class_names.items()
    ]


def resize(rgb: np.ndarray) -> np.ndarray:
    for axis in (0, 1):
        n, lines = rgb.shape[axis], []
        for i in range(128):
            weights = 1 - abs(np.arange(n) + 0.5 - (i + 0.5) * n / 128) / max(
                1, n / 128
            )
            source_indices = np.flatnonzero(weights > 0)
            lines.append(
                np.average(
                    rgb.take(source_indices, axis), axis, weights[source_indices]
                )
            )
        rgb = np.stack(lines, axis)
    return rgb


def tensor(rgb: np.ndarray) -> np.ndarray:
    return (np.moveaxis(rgb, 2, 0) / 255 - 0.5) / 0.5


@cache
def network(folder: str, name: str) -> list[np.ndarray]:
    """Load a model as a flat list of each layer's weights and biases, in layer order."""
    units = [row for row in rows(folder, "net_weights") if row["model_name"] == name]
    units.sort(key=lambda row: row["unit"])
    return [
        np.array([row[column] for row in units if row["layer"] == layer])
        for layer in sorted({row["layer"] for row in units})
        for column in ("weights", "bias")
    ]


def compute_activations(params: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Return the inputs, the hidden layers' ReLU activations and the final linear outputs."""
    activations = [x]
    for i in range(0, len(params), 2):
        z = activations[-1] @ params[i].T + params[i + 1]
        activations.append(z if i == len(params) - 2 else np.maximum(z, 0))
    return activations


def outputs(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return compute_activations(params, x)[-1]


def patch_embedding(params: list[np.ndarray], rgb: np.ndarray) -> np.ndarray:
    image = tensor(resize(rgb))
    offsets = range(0, 128, 16)
    patches = np.array(
        [image[:, r : r + 16, c : c + 16].flatten() for r in offsets for c in offsets]
    )
    return np.maximum(outputs(params, patches), 0).mean(axis=0)


def photo_embedding(folder: str, rgb: np.ndarray) -> np.ndarray:
    return patch_embedding(network(folder, "photo_backbone"), rgb)


def _kernel_offset_views(
    x: np.ndarray, kernel_size: int, stride: int
) -> dict[tuple[int, int], np.ndarray]:
    """Return a strided view of the zero-padded, channels-first image for each kernel offset."""
    image_size = x.shape[1]
    padded = np.pad(x, [(0, 0)] + [(kernel_size // 2, kernel_size // 2)] * 2)
    return {
        (r, c): padded[:, r : r + image_size : stride, c : c + image_size : stride]
        for r in range(kernel_size)
        for c in range(kernel_size)
    }


@cache
def _load_conv_weights(folder: str) -> dict:
    table = (
        pq.read_table(f"{folder}/residual_weights.parquet")
        .sort_by("channel")
        .to_pandas()
    )
    return dict(iter(table.groupby(["block", "conv"])))


def residual_outputs(folder: str, x: np.ndarray) -> np.ndarray:
    """Embed a tensor with the network in `residual_weights`, using direct convolutions."""
    layers = _load_conv_weights(folder)

    def conv_bn(x: np.ndarray, block: int, conv: str) -> np.ndarray:
        layer = layers[block, conv]
        kernel_size = layer["kernel"].iloc[0]
        stride = layer["stride"].iloc[0]
        kernels = np.stack(layer["weights"]).reshape(
            len(layer), -1, kernel_size, kernel_size
        )
        views = _kernel_offset_views(x, kernel_size, stride)
        y = sum(
            np.tensordot(kernels[:, :, r, c], view, 1) for (r, c), view in views.items()
        )
        batch_norm_cols = "scale", "shift", "mean", "variance"
        scale, shift, mean, variance = (
            layer[name].to_numpy()[:, None, None] for name in batch_norm_cols
        )
        return (y - mean) / np.sqrt(variance + 1e-5) * scale + shift

    x = np.max(
        list(_kernel_offset_views(conv_bn(x, 0, "stem").clip(0), 3, 2).values()), axis=0
    )
    for block in range(1, 9):
        shortcut = conv_bn(x, block, "shortcut") if (block, "shortcut") in layers else x
        x = (
            shortcut + conv_bn(conv_bn(x, block, "first").clip(0), block, "second")
        ).clip(0)
    return x.mean(axis=(1, 2))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def loss_and_accuracy(
    params: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> tuple[float, float]:
    logits = outputs(params, x)
    return (
        -log_softmax(logits)[range(len(y)), y].mean(),
        (logits.argmax(axis=1) == y).mean(),
    )


def gradient(
    params: list[np.ndarray], x: np.ndarray, y: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy for integer `y`, else of the mean squared error."""
    *inputs, output = compute_activations(params, x)
    if y.dtype.kind == "i":
        delta = (np.exp(log_softmax(output)) - np.eye(output.shape[1])[y]) / len(y)
    else:
        delta = 2 * (output - y[:, None]) / len(y)
    grads = []
    for layer_input, weights in zip(inputs[::-1], params[-2::-2]):
        grads = [delta.T @ layer_input, delta.sum(axis=0), *grads]
        delta = delta @ weights * (layer_input > 0)
    return grads


def adam_trajectory(params: list[np.ndarray], batches) -> list[list[np.ndarray]]:
    """Return the initial parameters and those after the Adam update on each (x, y) batch."""
    trajectory, first_moments, second_moments = (
        [params],
        [0] * len(params),
        [0] * len(params),
    )
    for t, (x, y) in enumerate(batches, start=1):
        grads = gradient(trajectory[-1], x, y)
        first_moments = [0.9 * m + 0.1 * g for m, g in zip(first_moments, grads)]
        second_moments = [
            0.999 * v + 0.001 * g * g for v, g in zip(second_moments, grads)
        ]
        trajectory.append(
            [
                p - 0.001 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
                for p, m, v in zip(trajectory[-1], first_moments, second_moments)
            ]
        )
    return trajectory


def daily_updates(folder: str) -> tuple[list[tuple], list[np.ndarray]]:
    """Apply one update per day of the feed and return the daily metrics and final parameters."""
    by_day = {}
    for row in usable_feed(folder):
        by_day.setdefault(row["arrived_at"].date(), []).append(
            [row["label"], *row["pixels"]]
        )
    days = sorted(by_day)
    batches = [
        (np.array(by_day[day])[:, 1:] / 255, np.array(by_day[day])[:, 0])
        for day in days
    ]
    trajectory = adam_trajectory(network(folder, "digit_small"), batches)
    metrics = []
    for step, (day, (x, y)) in enumerate(zip(days, batches), start=1):
        loss, _ = loss_and_accuracy(trajectory[step - 1], x, y)
        metrics.append(
            (
                day,
                step,
                len(y),
                loss,
                np.linalg.norm(np.concatenate(trajectory[step], None)),
            )
        )
    return metrics, trajectory[-1]


def unit_rows(params: list[np.ndarray]) -> list[tuple]:
    """Return a (layer, unit, bias, weights) row for every unit."""
    return [
        (i // 2 + 1, unit, params[i + 1][unit], params[i][unit])
        for i in range(0, len(params), 2)
        for unit in range(len(params[i]))
    ]


def flatten_layers(layers) -> list[np.ndarray]:
    """Convert loaded layers to the flat list of weights and biases that this module uses."""
    return [param for layer in layers for param in (layer.weights, layer.bias)]
