"""Image rollouts: detect servers running an outdated image and plan their replacement."""
