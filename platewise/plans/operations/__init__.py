"""Jobs for the order, kitchen and billing services, and the end-to-end flows that connect them."""
