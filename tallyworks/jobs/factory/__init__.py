"""Jobs for test-rig logs and other irregularly sampled readings."""
