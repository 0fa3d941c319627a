"""Train, save, load and apply detectors of manipulative wording."""
