"""DataFrame-to-DataFrame operators: cleaning, margin, facts, reports, quality,
regression, budget and approximate summaries."""
