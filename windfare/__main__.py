from windfare.cli import main

main()
