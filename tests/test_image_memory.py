"""Image steps hold few pixels at a time, however many images a batch has."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tagloom.operators import images as IM

MB = 1 << 20


class Rows:
    """Stands in for a DataFrame: keeps the function that would run in the tasks."""
    columns = ()

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        self.run = run
        return self

    def withColumnRenamed(self, old, new):
        return self


def photos(n, side):
    data = np.random.default_rng(1).integers(0, 256, side * side * 3, np.uint8).tobytes()
    return pa.RecordBatch.from_pylist([{"photo_id": i, "id": i, "orientation": 1, "height": side, "width": side, "nChannels": 3,
                                        "data": data, "error": None} for i in range(n)])


def peak(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_images_are_capped_strip_by_strip():
    img = np.random.default_rng(2).integers(0, 256, (1500, 2000, 3), np.uint8)
    assert peak(lambda: IM.resize(img, 1600, 1200)) < 16 * MB


def test_models_read_pixels_where_they_lie(spark):
    batch = photos(64, 400)
    run = IM.score_images(Rows(), lambda: lambda x: x[:, 0, 0], batch_size=4).run
    assert peak(lambda: [b.num_rows for b in run([batch])]) < 10 * MB


def test_preparation_holds_one_large_image_at_a_time():
    batch = photos(30, 700)
    run = IM.prepare_images(Rows()).run
    assert peak(lambda: [b.num_rows for b in run([batch])]) < 20 * MB


def test_crops_are_passed_on_before_they_pile_up():
    sizes = [b.nbytes for b in IM.center_crop(Rows()).run([photos(40, 600)])]
    assert len(sizes) > 1 and max(sizes) < 10 * MB


def test_each_line_of_an_enlarged_image_is_blended_across_once():
    class Counted(np.ndarray):
        taken = 0

        def __getitem__(self, at):
            Counted.taken += len(at)
            return np.asarray(self)[at]

    pixels = np.arange(33 * 20 * 3, dtype=np.uint8).reshape(33, 20, 3)
    assert (IM.resize(pixels.view(Counted), 256, 256) == IM.resize(pixels, 256, 256)).all() and Counted.taken == 33
