{daily}
