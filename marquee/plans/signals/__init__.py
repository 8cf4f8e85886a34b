"""Pre-release audience signals: search interest, reviews, and encyclopedia page views and edits."""
