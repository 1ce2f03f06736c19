"""Analytics on undirected, unweighted graphs given as ``src, dst`` rows of 64-bit ids."""
