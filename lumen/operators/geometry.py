"""Robust transform fitting on keypoint matches, and projected outlines.

Affine (3 matches) and projective (4 matches) hypotheses are drawn in rounds
of trials, each round solved and scored at once with batched NumPy linear
algebra.  A group (one frame pair, or one frame and template) stops as soon
as a hypothesis reaches the required inlier share or the trial budget is
spent; the best hypothesis is the one with most inliers, the earliest trial on
a tie.  Draws come from a generator seeded by the group key, so results do not
depend on partitioning.  Residuals are squared reprojection errors in pixels.
"""

from __future__ import annotations

import zlib

import numpy as np

ROUND = 100


def seed_of(*parts) -> int:
    return zlib.crc32("|".join(str(p) for p in parts).encode()) & 0x7FFFFFFF


def _draw(rng: np.random.Generator, n: int, k: int, trials: int) -> np.ndarray:
    """``trials x k`` distinct indices in 0..n-1 per row."""
    keys = rng.random((trials, n))
    return np.argpartition(keys, k - 1, axis=1)[:, :k] if n > k else np.tile(np.arange(n), (trials, 1))


def _affine_from(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Batched affine maps (T x 2 x 3) from 3-point samples; mask of solvable ones."""
    t = src.shape[0]
    m = np.concatenate([src, np.ones((t, 3, 1))], axis=2)
    det = np.linalg.det(m)
    ok = np.abs(det) > 1e-9
    out = np.zeros((t, 2, 3))
    if ok.any():
        sol = np.linalg.solve(m[ok], dst[ok])
        out[ok] = np.transpose(sol, (0, 2, 1))
    return out, ok


def _homography_from(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Batched homographies (T x 3 x 3, h33 = 1) from 4-point samples."""
    t = src.shape[0]
    x, y = src[..., 0], src[..., 1]
    u, v = dst[..., 0], dst[..., 1]
    zeros, ones = np.zeros_like(x), np.ones_like(x)
    rows_u = np.stack([x, y, ones, zeros, zeros, zeros, -u * x, -u * y], axis=2)
    rows_v = np.stack([zeros, zeros, zeros, x, y, ones, -v * x, -v * y], axis=2)
    a = np.concatenate([rows_u, rows_v], axis=1)
    b = np.concatenate([u, v], axis=1)
    det = np.linalg.det(a)
    ok = np.isfinite(det) & (np.abs(det) > 1e-9)
    out = np.zeros((t, 3, 3))
    if ok.any():
        h = np.linalg.solve(a[ok], b[ok][..., None])[..., 0]
        out[ok] = np.concatenate([h, np.ones((h.shape[0], 1))], axis=1).reshape(-1, 3, 3)
    return out, ok


def _residuals_affine(models: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    p = np.concatenate([src, np.ones((src.shape[0], 1))], axis=1)
    proj = np.einsum("tij,nj->tni", models, p)
    return ((proj - dst[None]) ** 2).sum(axis=2)


def _residuals_homography(models: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    p = np.concatenate([src, np.ones((src.shape[0], 1))], axis=1)
    proj = np.einsum("tij,nj->tni", models, p)
    w = proj[..., 2:3]
    with np.errstate(divide="ignore", invalid="ignore"):
        xy = proj[..., :2] / w
    err = ((xy - dst[None]) ** 2).sum(axis=2)
    return np.where(np.isfinite(err), err, np.inf)


def ransac(
    src: np.ndarray,
    dst: np.ndarray,
    kind: str,
    threshold: float,
    max_trials: int,
    stop_share: float,
    seed: int,
) -> tuple[np.ndarray | None, int, np.ndarray]:
    """Best transform of ``src`` onto ``dst``, its inlier count and inlier mask."""
    n = src.shape[0]
    k = 3 if kind == "affine" else 4
    if n < k:
        return None, 0, np.zeros(n, dtype=bool)
    fit = _affine_from if kind == "affine" else _homography_from
    resid = _residuals_affine if kind == "affine" else _residuals_homography
    rng = np.random.default_rng(seed)
    limit = threshold * threshold
    best_model, best_count, best_mask = None, -1, np.zeros(n, dtype=bool)
    done = 0
    while done < max_trials:
        t = min(ROUND, max_trials - done)
        idx = _draw(rng, n, k, t)
        models, ok = fit(src[idx], dst[idx])
        if ok.any():
            err = resid(models, src, dst)
            inl = (err <= limit) & ok[:, None]
            counts = inl.sum(axis=1)
            counts[~ok] = -1
            j = int(np.argmax(counts))
            if counts[j] > best_count:
                best_model, best_count, best_mask = models[j], int(counts[j]), inl[j]
        done += t
        if best_count >= stop_share * n:
            break
    if best_model is None:
        return None, 0, np.zeros(n, dtype=bool)
    return best_model, best_count, best_mask


def condition_number(h: np.ndarray) -> float:
    s = np.linalg.svd(h, compute_uv=False)
    return float(s[0] / s[-1]) if s[-1] > 0 else float("inf")


def project(h: np.ndarray, pts: np.ndarray) -> np.ndarray:
    p = np.concatenate([pts, np.ones((pts.shape[0], 1))], axis=1) @ h.T
    return p[:, :2] / p[:, 2:3]


def is_convex(quad: np.ndarray) -> bool:
    """Strictly convex polygon (all turns one way, none degenerate)."""
    n = len(quad)
    signs = []
    for i in range(n):
        a, b, c = quad[i], quad[(i + 1) % n], quad[(i + 2) % n]
        cross = (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])
        signs.append(np.sign(cross))
    return all(s > 0 for s in signs) or all(s < 0 for s in signs)
