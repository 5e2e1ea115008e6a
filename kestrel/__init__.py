"""kestrel: distributed optimization on Spark DataFrames.

Linear support vector machines trained by consensus ADMM, low-rank matrix
factorization by stratified SGD (DSGD) and by constant-step SGD, truncated
SVD, and the loading, validation, scoring, loss and convergence operators
around them.  Every operator takes and returns DataFrames; the data stays on
the cluster and only small, bounded state (a consensus vector, a spectrum,
scalars) reaches the driver.
"""

__version__ = "0.1.0"
