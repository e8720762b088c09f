"""User journey analyses: funnels, event transitions, carts and visits."""
