"""Imputation and scoring models for the film data. All train and predict on the cluster."""

# Pass as an estimator's ``maxIter`` so that only the convergence tolerance stops training.
UNTIL_CONVERGED = 2**31 - 1
