"""Fast approximate metrics from fixed-size sketches, for cases that tolerate 1-2% error."""
