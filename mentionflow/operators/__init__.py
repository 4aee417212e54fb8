"""DataFrame-to-DataFrame operators: mentions, counts, rankings, histograms,
windows, graphs and sketches."""
