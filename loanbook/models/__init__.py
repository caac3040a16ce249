"""Scoring, forecasting and segmentation models. None uses data from after its scoring date."""
