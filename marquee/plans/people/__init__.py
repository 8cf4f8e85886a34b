"""Historical performance of actors, directors and writers, and the movie-level metrics derived from it."""
