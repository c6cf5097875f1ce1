"""Text quality classification using a model trained on labelled documents."""
