"""A neural network for predicting statistics, its distributed training, and MLlib forecasts."""
