"""Revenue prediction for US movies: the dataset, features and ridge model."""
