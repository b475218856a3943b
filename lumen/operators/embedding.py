"""Image embeddings from a caller's frozen network, and cache upserts.

A network is any picklable object with ``model_id``, ``input_shape``
(height, width, channels) and ``__call__(batch) -> embeddings`` where ``batch``
is an ``N x H x W x C`` float32 array scaled to 0–1.  :class:`OnnxNetwork`
wraps an ONNX file with ONNX Runtime, opened once per Python worker.  Images
are resized bilinearly to the input shape, and the network gets a batch of them
at a time.

A network that ends in class scores works the same way (:func:`class_scores`);
:class:`SoftmaxNetwork` makes one from a linear head.  A network with its own
``dtype`` gets its batches in that type.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.images import gray_of, image_cols, resize_array
from lumen.operators.models import LinearHead
from lumen.operators.slices import sliced_udf

#: A network gets as many images at once as have this many input values.
BATCH_VALUES = 8_000_000

_SESSIONS: dict[str, object] = {}


class OnnxNetwork:
    """A frozen ONNX network; ``output`` names the penultimate layer."""

    def __init__(self, path: str, model_id: str, input_name: str, output: str, input_shape: tuple[int, int, int]):
        self.path = path
        self.model_id = model_id
        self.input_name = input_name
        self.output = output
        self.input_shape = input_shape

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        import onnxruntime as ort

        sess = _SESSIONS.get(self.path)
        if sess is None:
            sess = _SESSIONS[self.path] = ort.InferenceSession(self.path, providers=["CPUExecutionProvider"])
        return np.asarray(sess.run([self.output], {self.input_name: batch})[0]).reshape(len(batch), -1)


class SoftmaxNetwork:
    """Class probabilities of a linear head over all input values in row-major order."""

    dtype = np.float64

    def __init__(self, head: LinearHead, model_id: str, input_shape: tuple[int, int, int]):
        if head.dim != np.prod(input_shape):
            raise ValueError(f"{model_id} takes {head.dim} values, not images of shape {input_shape}")
        self.head = head
        self.model_id = model_id
        self.input_shape = input_shape

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        logits = batch.reshape(len(batch), -1) @ self.head.weights.T + self.head.bias
        grown = np.exp(logits - logits.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)


def to_input(px: np.ndarray, shape: tuple[int, int, int], dtype: type = np.float32) -> np.ndarray:
    """Resize a decoded BGR(A)/gray image to the network input, RGB or gray, 0–1."""
    h, w, c = shape
    if c == 1:
        img = gray_of(px)[:, :, None]
    else:
        img = px[:, :, [2, 1, 0]] if px.shape[2] >= 3 else np.repeat(px, 3, axis=2)
    return (resize_array(img, h, w) / 255.0).astype(dtype)


def class_scores(network) -> Column:
    """``network`` applied to the decoded images of a table: one array of scores for each."""
    shape = tuple(network.input_shape)
    dtype = getattr(network, "dtype", np.float32)
    at_once = max(1, BATCH_VALUES // int(np.prod(shape)))

    @sliced_udf(T.ArrayType(T.DoubleType()))
    def run(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
        images, scores = list(zip(h, w, c, data)), []
        for k in range(0, len(images), at_once):
            batch = [to_input(np.frombuffer(dd, np.uint8).reshape(int(hh), int(ww), int(cc)), shape, dtype) for hh, ww, cc, dd in images[k : k + at_once]]
            scores += list(np.asarray(network(np.stack(batch)), np.float64))
        return pd.Series(scores, dtype=object)

    return run(*image_cols())


def _embedded(images: DataFrame, network, pixels: str, array_of) -> DataFrame:
    shape = tuple(network.input_shape)

    @sliced_udf(T.ArrayType(T.FloatType()))
    def run(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
        if len(h) == 0:
            return pd.Series([], dtype=object)
        batch = np.stack([to_input(array_of(dd).reshape(int(hh), int(ww), int(cc)), shape) for hh, ww, cc, dd in zip(h, w, c, data)])
        return pd.Series(list(np.asarray(network(batch), dtype=np.float32)), dtype=object)

    return images.select("path", F.lit(network.model_id).alias("model_id"), run("height", "width", "n_channels", pixels).alias("embedding"))


def embed(images: DataFrame, network) -> DataFrame:
    """``path, model_id, embedding`` for decoded images (``path, height, width,
    n_channels, data``)."""
    return _embedded(images, network, "data", lambda data: np.frombuffer(data, dtype=np.uint8))


def embed_pixels(images: DataFrame, network) -> DataFrame:
    """The same for images whose samples are numbers (``pixels``), such as distorted copies."""
    return _embedded(images, network, "pixels", np.asarray)


def upsert_cache(cache: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace every cache row of a (path, model_id) present in ``fresh`` by the
    fresh row; keep all other rows unchanged."""
    keep = cache.join(fresh.select("path", "model_id").distinct(), ["path", "model_id"], "left_anti")
    return keep.unionByName(fresh.select(*cache.columns))
