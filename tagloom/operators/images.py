"""Image-table operators: EXIF orientation, channel order, size cap, crops and bilinear resizes.

Images use Spark's image struct (origin, height, width, nChannels, mode, data) with row-major
pixels. Sizes are plain column arithmetic (``image_geometry`` never touches pixels); pixel
steps run in ``mapInArrow`` with NumPy, one image at a time inside each Arrow batch, and the
whole preparation chain is fused into one pass so no intermediate image is materialised or
shuffled. To bound worker memory, pixels are read where they lie in the batch, large images are
resized strip by strip, and output is passed on every ``FLUSH_ROWS`` images or ``FLUSH_BYTES``.

Resizes are bilinear with half-pixel centres and clamped edges, without antialiasing.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SIDE = 1600
RESIZE = 256
CROP = 227
FLUSH_ROWS = 64
FLUSH_BYTES = 8 << 20
STRIP_VALUES = 1 << 18


class ImageError(ValueError):
    pass


# ---------------------------------------------------------------- pixel helpers (NumPy)

def as_array(height: int | None, width: int | None, channels: int | None, data: bytes | None) -> np.ndarray:
    """Pixels as an (h, w, c) uint8 array; ImageError for a null or wrongly sized buffer."""
    if data is None or height is None or width is None or channels is None:
        raise ImageError("null image")
    if height < 0 or width < 0 or channels <= 0 or len(data) != height * width * channels:
        raise ImageError("data length is not height*width*nChannels")
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def orient(img: np.ndarray, orientation: int | None) -> np.ndarray:
    """Apply an EXIF orientation: transpose (5-8), then flip top-bottom (3, 4, 7, 8), then
    flip left-right (2, 3, 6, 7). Other values, and null, change nothing."""
    if orientation in (5, 6, 7, 8):
        img = img.transpose(1, 0, 2)
    if orientation in (3, 4, 7, 8):
        img = img[::-1]
    if orientation in (2, 3, 6, 7):
        img = img[:, ::-1]
    return img


def swap_red_blue(img: np.ndarray) -> np.ndarray:
    if img.shape[2] != 3:
        raise ImageError("needs exactly three channels")
    return img[:, :, ::-1]


def capped_size(w: int, h: int, max_side: int = MAX_SIDE) -> tuple[int, int]:
    if w < max_side and h < max_side:
        return w, h
    if h > w:
        return max_side * w // h, max_side
    return max_side, max_side * h // w


def resize(img: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres and clamped edges, channels separately."""
    h, w, _ = img.shape
    if out_w <= 0 or out_h <= 0 or w == 0 or h == 0:
        raise ImageError("a side becomes 0")
    if (out_w, out_h) == (w, h):
        return img

    def axis(n_in: int, n_out: int):
        src = (np.arange(n_out, dtype=np.float64) + 0.5) * (n_in / n_out) - 0.5
        src = np.clip(src, 0, n_in - 1)
        i0 = np.floor(src).astype(np.int64)
        i1 = np.minimum(i0 + 1, n_in - 1)
        return i0, i1, (src - i0).astype(np.float32)

    x0, x1, fx = axis(w, out_w)
    y0, y1, fy = axis(h, out_h)
    fx = fx[None, :, None]

    def lines(ys: np.ndarray) -> np.ndarray:
        near = img[ys]
        return near[:, x0].astype(np.float32) * (1 - fx) + near[:, x1].astype(np.float32) * fx

    out = np.empty((out_h, out_w, img.shape[2]), np.uint8)
    step = max(1, STRIP_VALUES // max(w, out_w) // img.shape[2])
    for strip in (slice(start, start + step) for start in range(0, out_h, step)):
        # Enlarged images use a source line many times; it is blended across once.
        used, at = np.unique(np.stack([y0[strip], y1[strip]]), return_inverse=True)
        across, (upper, lower), fys = lines(used), at.reshape(2, -1), fy[strip, None, None]
        blended = across[upper] * (1 - fys) + across[lower] * fys
        out[strip] = np.rint(blended, out=blended)
    return out


def square_box(w: int, h: int) -> tuple[int, int, int]:
    """Side and origin of the largest centred square: x0 = w//2 - s//2 (not (w - s)//2)."""
    s = min(w, h)
    return s, w // 2 - s // 2, h // 2 - s // 2


def crop(img: np.ndarray, x0: int, y0: int, cw: int, ch: int) -> np.ndarray:
    return img[y0:y0 + ch, x0:x0 + cw]


def center_square(img: np.ndarray) -> np.ndarray:
    h, w, _ = img.shape
    s, x0, y0 = square_box(w, h)
    if s == 0:
        raise ImageError("a side becomes 0")
    return crop(img, x0, y0, s, s)


def prepare(img: np.ndarray, orientation: int | None, size: int = RESIZE, out: int = CROP) -> np.ndarray:
    """Orientation, size cap, centred square, resize to ``size`` and centred ``out`` crop."""
    if img.shape[2] != 3:
        raise ImageError("needs exactly three channels")
    img = orient(img, orientation)
    h, w, _ = img.shape
    cw, ch = capped_size(w, h)
    img = resize(img, cw, ch)
    img = center_square(img)
    img = resize(img, size, size)
    start = size // 2 - out // 2
    return crop(img, start, start, out, out)


def checksum(img: np.ndarray) -> float:
    """Sum of value * (x+1) * (y+1) * (c+1) over every byte."""
    h, w, c = img.shape
    columns = np.arange(1, h + 1, dtype=np.float64) @ img.reshape(h, w * c).astype(np.float64)
    return float(np.arange(1, w + 1, dtype=np.float64) @ columns.reshape(w, c) @ np.arange(1, c + 1, dtype=np.float64))


# ---------------------------------------------------------------- Spark plumbing

def image_columns(df: DataFrame, image_col: str = "image", orientation_col: str | None = "orientation") -> DataFrame:
    """photo_id, orientation and the flattened image fields, the only columns sent to Python."""
    orient_c = F.col(orientation_col) if orientation_col else F.lit(None).cast("int")
    return df.select("photo_id", orient_c.alias("orientation"),
                     *[F.col(f"{image_col}.{f}").alias(f) for f in ("height", "width", "nChannels", "mode", "data")])


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one. Binary values are views of the batch, not copies."""
    binary = [pa.types.is_binary(t) or pa.types.is_large_binary(t) for t in batch.schema.types]
    for values in zip(*batch.columns, strict=True):
        yield {name: v.as_buffer() if b else v.as_py() for name, v, b in zip(batch.schema.names, values, binary, strict=True)}


def map_images(df: DataFrame, fn: Callable[[dict], dict], schema: str) -> DataFrame:
    """Run ``fn`` on every image row inside ``mapInArrow``; ``fn`` returns the output row."""
    out_schema = pa.schema([(f.split(" ", 1)[0], _arrow_type(f.split(" ", 1)[1])) for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: list[dict] = []
        held = 0
        for batch in batches:
            for row in rows_of(batch):
                buf.append(fn(row))
                held += len(buf[-1].get("data") or b"")
                if len(buf) >= FLUSH_ROWS or held >= FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(buf, schema=out_schema)
                    buf, held = [], 0
        if buf:
            yield pa.RecordBatch.from_pylist(buf, schema=out_schema)

    return image_columns(df).mapInArrow(run, schema) if "image" in df.columns else df.mapInArrow(run, schema)


def _arrow_type(name: str) -> pa.DataType:
    return {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(),
            "boolean": pa.bool_(), "double": pa.float64()}[name]


def _safe(fn: Callable[[dict], dict], error_row: Callable[[dict, str], dict]) -> Callable[[dict], dict]:
    def wrapped(row: dict) -> dict:
        try:
            return fn(row)
        except ImageError as e:
            return error_row(row, str(e))
    return wrapped


def _pixels(row: dict) -> np.ndarray:
    return as_array(row["height"], row["width"], row["nChannels"], row["data"])


def orient_images(df: DataFrame) -> DataFrame:
    """Pixels with EXIF orientation applied; error and null outputs for invalid images."""
    def fn(row):
        img = orient(_pixels(row), row["orientation"])
        h, w, c = img.shape
        return {"photo_id": row["photo_id"], "height": h, "width": w, "nChannels": c,
                "data": img.tobytes(), "error": None}

    def err(row, msg):
        return {"photo_id": row["photo_id"], "height": None, "width": None, "nChannels": None, "data": None,
                "error": msg}

    return map_images(df, _safe(fn, err),
                      "photo_id long, height int, width int, nChannels int, data binary, error string")


def _flagged(fn_pixels: Callable[[dict], dict], fields: dict[str, str]) -> tuple[Callable, str]:
    schema = ", ".join(["photo_id long"] + [f"{k} {v}" for k, v in fields.items()] + ["has_error boolean"])

    def fn(row):
        out = {"photo_id": row["photo_id"], **fn_pixels(row), "has_error": False}
        return out

    def err(row, msg):
        return {"photo_id": row["photo_id"], **{k: None for k in fields}, "has_error": True}

    return _safe(fn, err), schema


def to_bgr(df: DataFrame) -> DataFrame:
    """First and third byte of every pixel swapped; other channel counts are errors."""
    def px(row):
        img = swap_red_blue(_pixels(row))
        return {"height": img.shape[0], "width": img.shape[1], "data": img.tobytes()}
    fn, schema = _flagged(px, {"height": "int", "width": "int", "data": "binary"})
    return map_images(df, fn, schema)


def cap_image_size(df: DataFrame, max_side: int = MAX_SIDE) -> DataFrame:
    """Images whose longer side reaches ``max_side`` shrunk to it, aspect ratio kept."""
    def px(row):
        img = _pixels(row)
        h, w, _ = img.shape
        cw, ch = capped_size(w, h, max_side)
        out = resize(img, cw, ch)
        return {"new_width": cw, "new_height": ch, "data": out.tobytes()}
    fn, schema = _flagged(px, {"new_width": "int", "new_height": "int", "data": "binary"})

    def with_sizes(row):
        # A side that shrinks to 0 is an error, but the computed size is still reported.
        out = fn(row)
        if out["has_error"] and row["data"] is not None and row["height"] and row["width"]:
            try:
                _pixels(row)
                out["new_width"], out["new_height"] = capped_size(row["width"], row["height"], max_side)
            except ImageError:
                pass
        return out
    return map_images(df, with_sizes, schema)


def center_crop(df: DataFrame) -> DataFrame:
    """The largest centred square of every image, bytes copied unchanged."""
    def px(row):
        img = _pixels(row)
        h, w, _ = img.shape
        s, x0, y0 = square_box(w, h)
        if s == 0:
            raise ImageError("a side becomes 0")
        out = crop(img, x0, y0, s, s)
        return {"side": s, "x0": x0, "y0": y0, "data": out.tobytes()}
    fn, schema = _flagged(px, {"side": "int", "x0": "int", "y0": "int", "data": "binary"})
    return map_images(df, fn, schema)


def resize_images(df: DataFrame, size: int = RESIZE) -> DataFrame:
    """Every image resized to ``size`` x ``size`` (small ones enlarged)."""
    def px(row):
        out = resize(_pixels(row), size, size)
        return {"height": size, "width": size, "data": out.tobytes()}
    fn, schema = _flagged(px, {"height": "int", "width": "int", "data": "binary"})
    return map_images(df, fn, schema)


def prepare_images(df: DataFrame, with_pixels: bool = True) -> DataFrame:
    """The fused chain to ``CROP`` x ``CROP`` x 3 model inputs, with a position-weighted checksum.

    Output: photo_id, height, width, data (when ``with_pixels``), checksum, error.
    """
    def fn(row):
        try:
            img = prepare(_pixels(row), row["orientation"])
        except ImageError as e:
            return {"photo_id": row["photo_id"], "height": None, "width": None, "data": None, "checksum": None,
                    "error": str(e)}
        return {"photo_id": row["photo_id"], "height": img.shape[0], "width": img.shape[1],
                "data": img.tobytes() if with_pixels else None,
                "checksum": checksum(img), "error": None}

    return map_images(df, fn, "photo_id long, height int, width int, data binary, checksum double, error string")


def geometry(df: DataFrame, image_col: str = "image", orientation_col: str = "orientation") -> DataFrame:
    """Preparation geometry from sizes alone (no Python): capped size, square side and origin."""
    img = F.col(image_col)
    swap = F.col(orientation_col).isin(5, 6, 7, 8)
    swap = F.coalesce(swap, F.lit(False))
    w = F.when(swap, img["height"]).otherwise(img["width"])
    h = F.when(swap, img["width"]).otherwise(img["height"])
    under = (w < MAX_SIDE) & (h < MAX_SIDE)
    cw = F.when(under, w).when(h > w, F.floor(MAX_SIDE * w / h)).otherwise(F.lit(MAX_SIDE)).cast("int")
    ch = F.when(under, h).when(h > w, F.lit(MAX_SIDE)).otherwise(F.floor(MAX_SIDE * h / w)).cast("int")
    out = df.select("photo_id", img.alias("img"), cw.alias("cap_width"), ch.alias("cap_height"))
    side = F.least("cap_width", "cap_height")
    valid = (F.col("img").isNotNull() & (F.col("img.nChannels") == 3)
             & (F.length(F.col("img.data")) == F.col("img.height") * F.col("img.width") * F.col("img.nChannels"))
             & (side > 0))
    valid = F.coalesce(valid, F.lit(False))
    return out.select(
        "photo_id", "cap_width", "cap_height",
        F.when(valid, side).alias("side"),
        F.when(valid, F.floor(F.col("cap_width") / 2) - F.floor(side / 2)).cast("int").alias("x0"),
        F.when(valid, F.floor(F.col("cap_height") / 2) - F.floor(side / 2)).cast("int").alias("y0"),
        valid.alias("valid"))



def score_images(prepared: DataFrame, make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 batch_size: int = 64, id_col: str = "photo_id") -> DataFrame:
    """Run a caller-supplied model over prepared images in batches: (id, vector, error).

    ``make_model()`` runs once per partition on the executor (load the exported model there)
    and returns a function from a (n, height, width, 3) uint8 array to an (n, d) array. Rows
    that failed preparation keep their error and get no vector.
    """
    schema = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float32())), ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        pending: list[dict] = []

        def flush():
            good = [r for r in pending if r["error"] is None]
            vectors = {}
            if good:
                x = np.stack([np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3)
                              for r in good])
                out = np.asarray(model(x), dtype=np.float32)
                vectors = {id(r): out[i].tolist() for i, r in enumerate(good)}
            rows = [{"id": r["id"], "vector": vectors.get(id(r)), "error": r["error"]} for r in pending]
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            for row in rows_of(batch):
                pending.append(row)
                if len(pending) >= batch_size:
                    yield flush()
                    pending = []
        if pending:
            yield flush()

    cols = prepared.select(F.col(id_col).alias("id"), "height", "width", "data", "error")
    return cols.mapInArrow(run, "id long, vector array<float>, error string").withColumnRenamed("id", id_col)
