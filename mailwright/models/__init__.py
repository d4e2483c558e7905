"""Scoring and segmentation models for email targeting."""
