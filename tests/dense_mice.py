"""A dense, single-machine statement of chained-equation imputation with Bayesian ridge, used
only as a test oracle for the distributed version on small made-up tables."""

from __future__ import annotations

import numpy as np


def bayes_ridge_svd(X: np.ndarray, y: np.ndarray, max_iter: int = 300, tol: float = 1e-3):
    """Evidence maximisation on centred data, solved through the SVD of X."""
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    n, p = Xc.shape
    eps = np.finfo(np.float64).eps
    alpha, lam = 1.0 / (np.var(yc) + eps), 1.0
    U, S, Vh = np.linalg.svd(Xc, full_matrices=False)
    eig = S**2
    Xty = Xc.T @ yc

    def coef(a, l):
        w = Vh.T @ (Vh / (eig + l / a)[:, None]) @ Xty
        return w, float(np.sum((yc - Xc @ w) ** 2))

    w_old = None
    for i in range(max_iter):
        w, rmse = coef(alpha, lam)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2e-6) / (float(np.sum(w**2)) + 2e-6)
        alpha = (n - gamma + 2e-6) / (rmse + 2e-6)
        if w_old is not None and np.sum(np.abs(w_old - w)) < tol:
            break
        w_old = w.copy()
    w, _ = coef(alpha, lam)
    return w, ym - xm @ w, alpha, lam


def dense_mice(X: np.ndarray, lo, hi, max_iter: int = 50, tol: float = 1e-3):
    mask = np.isnan(X)
    means = np.nanmean(X, axis=0)
    Xf = np.where(mask, means, X)
    miss = mask.sum(axis=0)
    order = [j for j in np.argsort(miss, kind="mergesort") if miss[j] > 0]
    thr = tol * np.max(np.abs(X[~mask]))
    trace = []
    for r in range(max_iter):
        prev = Xf.copy()
        for j in order:
            others = [k for k in range(X.shape[1]) if k != j]
            obs = ~mask[:, j]
            w, b, _, _ = bayes_ridge_svd(Xf[obs][:, others], Xf[obs, j])
            pred = b + Xf[mask[:, j]][:, others] @ w
            Xf[mask[:, j], j] = np.clip(pred, lo[j], hi[j])
        change = np.abs(Xf - prev).sum(axis=1).max()
        trace.append(change)
        if change < thr:
            break
    return Xf, trace
