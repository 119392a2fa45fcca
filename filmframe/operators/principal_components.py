"""Principal component analysis (PCA) of token sets, for a vocabulary of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from filmframe.functions.sql import array_literal
from filmframe.operators.joins import salted_lookup
from filmframe.operators.token_matrices import InlineMatrix, TableMatrix
from filmframe.operators.token_sets import with_token_indices
from filmframe.operators.vocabulary import MAX_INLINE_TOKENS
from filmframe.runtime import materialize

# Each iteration multiplies as many vectors as fit in this many entries. A small vocabulary needs only one iteration.
_NUMBERS_PER_PASS = 1 << 18
_DIRECTIONS_PER_COMPONENT = 12
_MAX_PASSES, _RESIDUAL_TOLERANCE = 1_000, 1e-10
_NO_VARIANCE, _DEPENDENT = 1e-12, 1e-12
_TIE_TOLERANCE = 1e-9

Matrix = InlineMatrix | TableMatrix


@dataclass(frozen=True)
class TokenComponents:
    """A PCA model of the centred, unscaled multi-hot vectors of a ``tokens`` column.

    Signs are normalized so that each component's largest loading is positive, which makes fits reproducible. A
    zero-variance component has null loadings and always scores 0. Vocabularies of up to ``max_inline`` tokens
    are inlined as query literals; larger ones stay distributed throughout fitting and scoring.
    """

    table: DataFrame
    """Columns: ``token``, ``share`` (fraction of rows containing it), ``loading_1``, ``loading_2``, etc."""
    variances: tuple[float | None, ...]
    max_inline: int = MAX_INLINE_TOKENS

    @classmethod
    def fit(
        cls, sets: DataFrame, n_components: int = 2, max_inline: int = MAX_INLINE_TOKENS
    ) -> TokenComponents:
        """Fit the model. Sets are deduplicated and weighted by count, so each iteration scans only distinct sets."""
        weighted = materialize(sets.groupBy("tokens").agg(count("*").alias("weight")))
        n_rows = weighted.agg(F.sum("weight")).first()[0] or 1
        exploded = weighted.select(explode("tokens").alias("token"), "weight")
        vocabulary = materialize(
            exploded.groupBy("token").agg((F.sum("weight") / n_rows).alias("share"))
        )
        n_tokens = vocabulary.count()
        width = _DIRECTIONS_PER_COMPONENT * n_components
        eigvals, eigvecs = [], vocabulary
        if n_tokens > max_inline:
            eigvals, eigvecs = _compute_top_eigenpairs(
                TableMatrix.random(weighted, vocabulary, width),
                n_rows,
                n_components,
                width,
            )
        elif n_tokens:
            width = max(_NUMBERS_PER_PASS // n_tokens, width)
            subspace = InlineMatrix.random(
                weighted, vocabulary.toArrow().sort_by("token"), min(width, n_tokens)
            )
            eigvals, eigvecs = _compute_top_eigenpairs(
                subspace, n_rows, n_components, width
            )
        variances = [float(value) for value in eigvals if value > _NO_VARIANCE]
        padding = [None] * (n_components - len(variances))
        columns = [
            *_normalize_signs(eigvecs, eigvecs.columns[2 : 2 + len(variances)]),
            *map(lit, padding),
        ]
        loadings = (
            column.cast("double").alias(f"loading_{index}")
            for index, column in enumerate(columns, 1)
        )
        return cls(
            eigvecs.select("token", "share", *loadings),
            (*variances, *padding),
            max_inline,
        )

    def loadings(self) -> DataFrame:
        """Return one row per token with its ``share`` of the rows, its loadings and the component variances."""
        variances = (lit(value).cast("double") for value in self.variances)
        return self.table.withColumns(
            {f"variance_{index}": value for index, value in enumerate(variances, 1)}
        )

    def transform(self, sets: DataFrame, key: str = "row_id") -> DataFrame:
        """Add the centred scores ``pc1``, ``pc2``, etc. Unknown tokens are ignored, and equal sets get equal scores.

        A small vocabulary needs no shuffle. A large one is joined, and scores are joined back on the unique ``key``.
        """
        table = self.table.fillna(0.0)
        loading_columns = self.table.columns[2:]
        inline_table = table.limit(self.max_inline + 1).toArrow().sort_by("token")
        if len(inline_table) <= self.max_inline:
            mean_scores = [
                inline_table[name].to_numpy() @ inline_table["share"].to_numpy()
                for name in loading_columns
            ]
            df = with_token_indices(sets, inline_table["token"].to_pylist())
            loading_arrays = [
                _gather_loadings(inline_table[name].to_pylist())
                for name in loading_columns
            ]
        else:
            mean_scores = table.agg(
                *(F.sum(col(name) * col("share")) for name in loading_columns)
            ).first()
            exploded = sets.select(key, explode("tokens").alias("token"))
            matched = salted_lookup(exploded, table, ["token"], key).dropna()
            row_loadings = matched.groupBy(key).agg(
                sort_array(collect_list(struct(*loading_columns))).alias("_loadings")
            )
            df = sets.join(row_loadings, key, "left")
            loading_arrays = [
                coalesce(f"_loadings.{name}", array()) for name in loading_columns
            ]
        scores = {
            f"pc{index}": aggregate(
                loadings,
                lit(-float(mean_score)),
                lambda score, loading: score + loading,
            )
            for index, (loadings, mean_score) in enumerate(
                zip(loading_arrays, mean_scores, strict=True), 1
            )
        }
        return df.withColumns(scores).select(*sets.columns, *scores)


def _gather_loadings(loadings: list[float]) -> Column:
    loading_array = array_literal(loadings, "double")
    return F.transform("positions", lambda position: get(loading_array, position))


def _compute_top_eigenpairs(
    subspace: Matrix, n_rows: int, n_components: int, width: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the largest eigenvalues of the covariance matrix and a DataFrame of their eigenvectors.

    Uses locally optimal subspace iteration (Knyazev, 2001). Each iteration searches a subspace of ``width``
    columns: the current Ritz vectors, their residuals and their previous search directions. Only inner products
    of columns are needed, so the same code handles local and distributed matrices.
    """
    gram, n_ritz = subspace.gram(), 0
    for _ in range(_MAX_PASSES):
        to_basis = _orthonormalize_residuals_last(gram, n_ritz)
        extended = subspace.times(to_basis).extended()
        rank = to_basis.shape[1]
        extended_gram = extended.gram()
        # Express the basis and its image under the covariance matrix as linear combinations of the extended columns.
        basis = np.eye(2 * rank + 1, rank)
        image = np.vstack(
            [np.zeros((rank, rank)), np.eye(rank), -n_rows * extended_gram[-1:, :rank]]
        ) / max(n_rows - 1, 1)
        refinement = _compute_orthonormal_transform(extended_gram[:rank, :rank])
        eigvals, eigvecs = np.linalg.eigh(
            refinement.T @ basis.T @ extended_gram @ image @ refinement
        )
        eigvals = eigvals[::-1][: width // 3]
        eigvecs = refinement @ eigvecs[:, ::-1][:, : width // 3]
        previous = to_basis.T @ gram[:, :n_ritz]
        directions = (eigvecs - previous @ (previous.T @ eigvecs))[:, :n_ritz]
        subspace = extended.times(
            np.hstack(
                [
                    basis @ eigvecs,
                    image @ eigvecs - basis @ eigvecs * eigvals,
                    basis @ directions,
                ]
            )
        )
        gram, n_ritz = subspace.gram(), len(eigvals)
        n_eigenpairs = min(n_components, n_ritz)
        residual_norm = np.sqrt(gram.diagonal()[n_ritz : n_ritz + n_eigenpairs].sum())
        if residual_norm <= max(_RESIDUAL_TOLERANCE * eigvals[0], _NO_VARIANCE):
            return (
                eigvals[:n_eigenpairs],
                subspace.times(np.eye(len(gram), n_eigenpairs)).table(),
            )
    raise ArithmeticError(
        f"the principal components did not settle in {_MAX_PASSES} passes"
    )


def _orthonormalize_residuals_last(gram: np.ndarray, n_ritz: int) -> np.ndarray:
    """Return a transform to an orthonormal basis with the residuals last, so only they need a new matrix product."""
    is_residual = np.isin(np.arange(len(gram)), range(n_ritz, 2 * n_ritz))
    leading_basis, residuals = (
        np.eye(len(gram))[:, mask]
        @ _compute_orthonormal_transform(gram[np.ix_(mask, mask)])
        for mask in (~is_residual, is_residual)
    )
    residuals -= leading_basis @ (leading_basis.T @ gram @ residuals)
    eigvals, eigvecs = np.linalg.eigh(residuals.T @ gram @ residuals)
    is_independent = eigvals > _DEPENDENT
    return np.hstack(
        [
            leading_basis,
            residuals @ eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent]),
        ]
    )


def _compute_orthonormal_transform(gram: np.ndarray) -> np.ndarray:
    """Return the transform that maps columns to an orthonormal basis of their span, given their Gram matrix."""
    norms = np.sqrt(gram.diagonal())
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    eigvals, eigvecs = np.linalg.eigh(gram * np.outer(scales, scales))
    is_independent = eigvals > _DEPENDENT
    return (
        scales[:, np.newaxis]
        * eigvecs[:, is_independent]
        / np.sqrt(eigvals[is_independent])
    )


def _normalize_signs(df: DataFrame, columns: list[str]) -> list[Column]:
    """Flip signs so that each column's largest-magnitude entry is positive, breaking ties by smallest token."""
    if not columns:
        return []
    maxima = df.agg(*(F.max(F.abs(name)) for name in columns)).first()
    candidates = (
        when(F.abs(name) >= max_abs - _TIE_TOLERANCE, col("token"))
        for name, max_abs in zip(columns, maxima)
    )
    signs = df.agg(
        *(F.sign(min_by(name, token)) for name, token in zip(columns, candidates))
    ).first()
    return [col(name) * sign for name, sign in zip(columns, signs)]
