"""Title database jobs: load the dumps, select movies and match the budget list to titles."""
