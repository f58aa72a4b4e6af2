"""The steps that run as NumPy, Arrow or plain Python inside tasks, on rows of bounded size."""
