"""DataFrame operators: cleaning, marts, quality reports, text, models, merges, sketches."""
